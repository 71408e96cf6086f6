-- Accuracy over each attempt and up to 19 before it, per student in time order.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT interaction_id, user_id AS student_id, timestamp,
       CAST(count(*) OVER w AS INTEGER) AS window_attempts,
       CAST(100.0 AS DOUBLE) * sum(is_correct) OVER w / count(*) OVER w AS rolling_correctness
FROM graded
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, interaction_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
