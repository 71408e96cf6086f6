-- Per attempted question, how many attempts chose each option, another answer or none.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT question_id, any_value(correct_answer) AS correct_answer,
       count(*) FILTER (WHERE user_answer = 'a') AS count_a, count(*) FILTER (WHERE user_answer = 'b') AS count_b,
       count(*) FILTER (WHERE user_answer = 'c') AS count_c, count(*) FILTER (WHERE user_answer = 'd') AS count_d,
       count(*) FILTER (WHERE user_answer NOT IN ('a', 'b', 'c', 'd')) AS count_other,
       count(*) FILTER (WHERE user_answer IS NULL) AS count_none
FROM graded GROUP BY question_id
