-- Per student and topic tag (distinct non-empty tokens): attempts and percent correct.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id), topics AS (
  SELECT DISTINCT question_id, tag FROM (SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL) x
  WHERE tag <> '')
SELECT g.user_id AS student_id, t.tag, count(*) AS attempts, CAST(sum(g.is_correct) AS BIGINT) AS correct_attempts,
       CAST(100.0 AS DOUBLE) * sum(g.is_correct) / count(*) AS correctness
FROM graded g JOIN topics t USING (question_id) GROUP BY ALL
