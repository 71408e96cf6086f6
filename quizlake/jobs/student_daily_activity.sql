-- Per student and UTC day: attempts, correct attempts and seconds spent.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT user_id AS student_id, CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER) AS DATE) AS day,
       count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
       coalesce(CAST(sum(elapsed_time) AS BIGINT) / 1000, 0.0) AS seconds_spent
FROM graded GROUP BY ALL
