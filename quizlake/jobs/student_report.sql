-- Per student: attempts, percent correct, gap to the population and the wrong answers by interaction id.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id), qstats AS (
  SELECT question_id, any_value(tags) AS tags, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
         count(elapsed_time) AS timed_attempts, CAST(sum(elapsed_time) AS BIGINT) AS total_ms
  FROM graded GROUP BY question_id),
per_student AS (SELECT user_id, count(*) AS n, sum(is_correct) AS c FROM graded GROUP BY user_id),
population AS (SELECT CAST(100.0 AS DOUBLE) * (CAST(sum(c) AS DOUBLE) / sum(n)) AS p FROM per_student),
wrong AS (
  SELECT g.user_id, list_sort(list({
           'interaction_id': g.interaction_id, 'question_id': g.question_id, 'elapsed_time': g.elapsed_time / 1000,
           'average_time_taken_on_this_q': CASE WHEN s.timed_attempts > 0 THEN s.total_ms / s.timed_attempts / 1000 END,
           'average_correctness_of_this_q': CAST(100.0 AS DOUBLE) * s.correct_attempts / s.attempts,
           'student_answer': g.user_answer, 'correct_answer': g.correct_answer})) AS wrong_answers
  FROM graded g JOIN qstats s USING (question_id)
  WHERE g.user_answer <> g.correct_answer GROUP BY g.user_id)
SELECT ps.user_id AS student_id, ps.n AS total_questions_solved,
       CAST(100.0 AS DOUBLE) * ps.c / ps.n AS student_correctness,
       CAST(100.0 AS DOUBLE) * ps.c / ps.n - (SELECT p FROM population) AS correctness_comparison,
       coalesce(w.wrong_answers, []) AS wrong_answers
FROM per_student ps LEFT JOIN wrong w USING (user_id)
