-- Lecture views with the same student's answers on the lecture's topic in the two hours after.
SELECT i.interaction_id, v.lecture_id, v.watched_at, v.user_id AS student_id, i.question_id,
       CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
FROM (SELECT DISTINCT * FROM lecture_views) v JOIN lectures l ON l.lecture_id = v.lecture_id
JOIN interactions i ON i.user_id = v.user_id AND i.timestamp > v.watched_at AND i.timestamp <= v.watched_at + 7200000
JOIN questions q ON q.question_id = i.question_id AND list_contains(string_split(q.tags, ';'), l.tags)
