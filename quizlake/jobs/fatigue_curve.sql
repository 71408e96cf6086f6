-- Percent correct by how many questions the student had answered in the hour before.
WITH graded AS (
  SELECT i.*, q.correct_answer, q.tags, q.part, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
counted AS (SELECT ok, count(*) OVER (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING) AS answered_before FROM graded)
SELECT answered_before, count(*) AS attempts, sum(ok) AS correct_attempts, CAST(100.0 AS DOUBLE) * sum(ok) / count(*) AS correctness
FROM counted GROUP BY answered_before
