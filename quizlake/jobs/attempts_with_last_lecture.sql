-- Each graded attempt beside the last catalog lecture its student had watched before it.
WITH graded AS (
  SELECT i.*, q.correct_answer, q.tags, q.part, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
watched AS (SELECT user_id, watched_at, min(lecture_id) AS lecture_id FROM lecture_views WHERE lecture_id IN (SELECT lecture_id FROM lectures) GROUP BY ALL)
SELECT g.interaction_id, g.user_id AS student_id, g.question_id, g.ok AS is_correct, w.lecture_id, w.watched_at,
       CASE WHEN w.lecture_id IS NOT NULL THEN coalesce(list_contains(string_split(g.tags, ';'), l.tags), false) END AS same_topic
FROM graded g ASOF LEFT JOIN watched w ON g.user_id = w.user_id AND g.timestamp > w.watched_at LEFT JOIN lectures l ON l.lecture_id = w.lecture_id
