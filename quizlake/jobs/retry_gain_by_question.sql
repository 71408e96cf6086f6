-- Per question: retried (student, question) pairs, first-wrong-last-right, the reverse, and the net share.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.question_id, i.user_answer, i.elapsed_time,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
outcomes AS (
  SELECT user_id, question_id, arg_min(is_correct, (timestamp, interaction_id)) = 1 AS first_correct,
         arg_max(is_correct, (timestamp, interaction_id)) = 1 AS last_correct
  FROM graded GROUP BY user_id, question_id HAVING count(*) >= 2)
SELECT question_id, count(*) AS retried,
       count(*) FILTER (WHERE NOT first_correct AND last_correct) AS fixed,
       count(*) FILTER (WHERE first_correct AND NOT last_correct) AS broken,
       CAST(100.0 AS DOUBLE) * (count(*) FILTER (WHERE NOT first_correct AND last_correct)
                                - count(*) FILTER (WHERE first_correct AND NOT last_correct)) / count(*) AS net_gain
FROM outcomes GROUP BY question_id
