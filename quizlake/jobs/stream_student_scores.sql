-- The student scores the stream must converge to: student_scores over every attempt.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.question_id, i.user_answer, i.elapsed_time, q.correct_answer,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT user_id AS student_id, count(*) AS total_questions_solved,
       CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS student_correctness
FROM graded GROUP BY user_id
