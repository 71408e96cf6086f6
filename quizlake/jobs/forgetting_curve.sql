-- Per number of days since a right answer: repetitions and how many were right again.
WITH graded AS (
  SELECT i.*, q.correct_answer, q.tags, q.part, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
once AS (SELECT user_id, question_id, timestamp, solving_id, user_answer, elapsed_time, ok, min(interaction_id) AS id FROM graded GROUP BY ALL),
pairs AS (SELECT ok, lag(ok) OVER w AS was, (timestamp - lag(timestamp) OVER w) // 86400000 AS days_since
          FROM once WINDOW w AS (PARTITION BY user_id, question_id ORDER BY timestamp, id))
SELECT days_since, count(*) AS repetitions, sum(ok) AS still_correct, CAST(100.0 AS DOUBLE) * sum(ok) / count(*) AS retention
FROM pairs WHERE was = 1 GROUP BY days_since
