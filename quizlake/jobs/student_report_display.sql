-- The student headline numbers rounded to two decimals, nearest to the exact double, ties to even.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
per_student AS (SELECT user_id, count(*) AS n, sum(is_correct) AS c FROM graded GROUP BY user_id),
population AS (SELECT CAST(100.0 AS DOUBLE) * (CAST(sum(c) AS DOUBLE) / sum(n)) AS p FROM per_student),
raw AS (SELECT user_id, n, CAST(100.0 AS DOUBLE) * c / n AS sc,
               CAST(100.0 AS DOUBLE) * c / n - (SELECT p FROM population) AS cc FROM per_student)
SELECT user_id AS student_id, n AS total_questions_solved,
       CAST(printf('%.2f', sc) AS DOUBLE) AS student_correctness,
       CAST(printf('%.2f', cc) AS DOUBLE) AS correctness_comparison
FROM raw
