-- Attempts joined to the catalog by exact question id, with the answer key, tags and a 0/1 correctness flag.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT interaction_id, user_id, question_id, user_answer, elapsed_time, correct_answer, tags, is_correct FROM graded
