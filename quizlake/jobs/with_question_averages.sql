-- Every graded attempt beside its question's mean seconds and percent correct.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id), qstats AS (
  SELECT question_id, any_value(tags) AS tags, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
         count(elapsed_time) AS timed_attempts, CAST(sum(elapsed_time) AS BIGINT) AS total_ms
  FROM graded GROUP BY question_id)
SELECT g.interaction_id, g.user_id, g.question_id, g.user_answer, g.correct_answer, g.elapsed_time,
       CASE WHEN s.timed_attempts > 0 THEN s.total_ms / s.timed_attempts / 1000 END AS average_time_taken_on_this_q,
       CAST(100.0 AS DOUBLE) * s.correct_attempts / s.attempts AS average_correctness_of_this_q
FROM graded g JOIN qstats s USING (question_id)
