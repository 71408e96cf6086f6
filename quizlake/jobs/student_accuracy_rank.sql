-- Competition rank and percentile of every student by percent correct.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
s AS (SELECT user_id AS student_id, CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS student_correctness FROM graded GROUP BY user_id)
SELECT student_id, student_correctness,
       rank() OVER (ORDER BY student_correctness DESC) AS rank,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE CAST((rank() OVER (ORDER BY student_correctness ASC)) - 1 AS DOUBLE) / (count(*) OVER () - 1) END AS percentile
FROM s
