-- Key values that are NULL or held by more than one row, per stored table.
SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM interactions GROUP BY interaction_id HAVING interaction_id IS NULL OR count(*) > 1
UNION ALL SELECT 'students', CAST(student_id AS VARCHAR), count(*) FROM students GROUP BY student_id
  HAVING student_id IS NULL OR count(*) > 1
UNION ALL SELECT 'questions', question_id, count(*) FROM questions GROUP BY question_id
  HAVING question_id IS NULL OR count(*) > 1
UNION ALL SELECT 'lectures', lecture_id, count(*) FROM lectures GROUP BY lecture_id
  HAVING lecture_id IS NULL OR count(*) > 1
