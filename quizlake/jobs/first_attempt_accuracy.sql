-- Per question, percent correct on students' first tries (smallest timestamp, then id).
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
firsts AS (SELECT user_id, question_id, arg_min(is_correct, (timestamp, interaction_id)) AS c FROM graded GROUP BY ALL)
SELECT question_id, count(*) AS students, CAST(sum(c) AS BIGINT) AS first_try_correct,
       CAST(100.0 AS DOUBLE) * sum(c) / count(*) AS first_try_correctness
FROM firsts GROUP BY question_id
