-- The question statistics the stream must converge to: question_stats over every attempt.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.question_id, i.user_answer, i.elapsed_time, q.correct_answer,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT question_id, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
       count(elapsed_time) AS timed_attempts, CAST(sum(elapsed_time) AS BIGINT) AS total_ms,
       CASE WHEN count(elapsed_time) > 0 THEN CAST(sum(elapsed_time) AS BIGINT) / count(elapsed_time) / 1000 END AS average_time_taken,
       CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS average_correctness
FROM graded GROUP BY question_id
