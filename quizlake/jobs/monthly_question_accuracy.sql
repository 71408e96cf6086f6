-- Percent correct per question and UTC month.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT question_id, strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER), '%Y-%m') AS month,
       count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
       CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS correctness
FROM graded GROUP BY ALL
