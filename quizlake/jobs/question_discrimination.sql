-- Per question: correlation of correctness with the attempting student's overall accuracy (NULL without variance).
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
acc AS (SELECT user_id, avg(is_correct) AS a FROM graded GROUP BY user_id),
j AS (SELECT g.question_id, CAST(g.is_correct AS DOUBLE) AS x, acc.a AS y FROM graded g JOIN acc USING (user_id))
SELECT question_id, count(*) AS attempts,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS discrimination
FROM j GROUP BY question_id
