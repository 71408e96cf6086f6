-- Exact median answer time in seconds per question with a known time (mean of the middle two if even).
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
r AS (SELECT question_id, elapsed_time, row_number() OVER (PARTITION BY question_id ORDER BY elapsed_time) AS k,
             count(*) OVER (PARTITION BY question_id) AS n
      FROM graded WHERE elapsed_time IS NOT NULL)
SELECT question_id, any_value(n) AS timed_attempts,
       CAST(CAST(max(elapsed_time) FILTER (WHERE k = (n + 1) // 2) AS BIGINT)
            + CAST(max(elapsed_time) FILTER (WHERE k = n // 2 + 1) AS BIGINT) AS DOUBLE) / 2000 AS median_seconds
FROM r GROUP BY question_id
