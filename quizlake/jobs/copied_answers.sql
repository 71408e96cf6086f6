-- Pairs of students with the same wrong answer to the same question within five minutes.
WITH graded AS (
  SELECT i.*, q.correct_answer, q.tags, q.part, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
wrong AS (SELECT DISTINCT question_id, user_answer, user_id, timestamp FROM graded WHERE user_answer <> correct_answer)
SELECT a.user_id AS student_a, b.user_id AS student_b, count(DISTINCT a.question_id) AS shared_questions, min(least(a.timestamp, b.timestamp)) AS first_match_at
FROM wrong a JOIN wrong b ON a.question_id = b.question_id AND a.user_answer = b.user_answer AND a.user_id < b.user_id
 AND b.timestamp BETWEEN a.timestamp - 300000 AND a.timestamp + 300000
GROUP BY a.user_id, b.user_id
