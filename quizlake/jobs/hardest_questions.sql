-- The first twenty questions of the difficulty order.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id), qstats AS (
  SELECT question_id, any_value(tags) AS tags, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
         count(elapsed_time) AS timed_attempts, CAST(sum(elapsed_time) AS BIGINT) AS total_ms
  FROM graded GROUP BY question_id),
s AS (SELECT question_id, CASE WHEN timed_attempts > 0 THEN total_ms / timed_attempts / 1000 END AS average_time_taken,
             CAST(100.0 AS DOUBLE) * correct_attempts / attempts AS average_correctness FROM qstats),
n AS (SELECT row_number() OVER (ORDER BY average_correctness ASC, average_time_taken DESC NULLS LAST, question_id ASC) AS position,
             question_id, average_time_taken, average_correctness FROM s)
SELECT * FROM n WHERE position <= 20
