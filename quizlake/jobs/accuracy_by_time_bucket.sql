-- Percent correct by answer-time band.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT bucket, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
       CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS correctness
FROM (SELECT is_correct, CASE WHEN elapsed_time IS NULL THEN 'unknown' WHEN elapsed_time < 0 THEN 'negative'
        WHEN elapsed_time < 5000 THEN '0-5' WHEN elapsed_time < 10000 THEN '5-10' WHEN elapsed_time < 20000 THEN '10-20'
        WHEN elapsed_time < 40000 THEN '20-40' WHEN elapsed_time < 80000 THEN '40-80' ELSE '80+' END AS bucket FROM graded) x
GROUP BY bucket
