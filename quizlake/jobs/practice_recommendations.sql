-- Per student, ten catalog questions never tried on the tag with most wrong answers (ties by tag), easiest first.
WITH graded AS (
  SELECT i.user_id, i.question_id, i.user_answer, q.correct_answer
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
topics AS (
  SELECT DISTINCT question_id, tag FROM (SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL) x
  WHERE tag <> ''),
weakest AS (
  SELECT user_id, tag FROM graded JOIN topics USING (question_id) WHERE user_answer <> correct_answer GROUP BY user_id, tag
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, tag) = 1),
rates AS (
  SELECT question_id, CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE user_answer = correct_answer) / count(*) AS average_correctness
  FROM graded GROUP BY question_id),
ranked AS (
  SELECT w.user_id, w.tag, t.question_id, r.average_correctness,
         row_number() OVER (PARTITION BY w.user_id ORDER BY r.average_correctness DESC NULLS LAST, t.question_id) AS position
  FROM weakest w JOIN topics t ON t.tag = w.tag LEFT JOIN rates r ON r.question_id = t.question_id
  WHERE NOT EXISTS (SELECT 1 FROM graded g WHERE g.user_id = w.user_id AND g.question_id = t.question_id))
SELECT user_id AS student_id, CAST(position AS INTEGER) AS position, tag, question_id, average_correctness
FROM ranked WHERE position <= 10
