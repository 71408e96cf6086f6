-- Correct and total graded attempts over everyone, and their ratio.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT CAST(coalesce(sum(is_correct), 0) AS BIGINT) AS overall_correct, count(*) AS total_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(is_correct) AS DOUBLE) / count(*) END AS overall_correctness
FROM graded
