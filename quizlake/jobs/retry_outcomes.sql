-- Per student and question tried at least twice: whether the first and last tries were right.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT user_id AS student_id, question_id, count(*) AS attempts,
       arg_min(is_correct, (timestamp, interaction_id)) = 1 AS first_correct,
       arg_max(is_correct, (timestamp, interaction_id)) = 1 AS last_correct
FROM graded GROUP BY user_id, question_id HAVING count(*) >= 2
