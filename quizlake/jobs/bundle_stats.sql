-- Per question bundle: attempted questions, attempts, percent correct and mean seconds.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT bundle_id, count(DISTINCT question_id) AS questions, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
       CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS correctness,
       CASE WHEN count(elapsed_time) > 0 THEN CAST(sum(elapsed_time) AS BIGINT) / (1000 * count(elapsed_time)) END AS average_time_taken
FROM graded GROUP BY bundle_id
