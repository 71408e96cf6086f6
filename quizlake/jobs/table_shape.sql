-- Row and column counts of each loaded table.
SELECT 'interactions' AS table_name, count(*) AS row_count, 7 AS column_count FROM interactions
UNION ALL SELECT 'students', count(*), 1 FROM students
UNION ALL SELECT 'questions', count(*), 7 FROM questions
UNION ALL SELECT 'lectures', count(*), 5 FROM lectures
UNION ALL SELECT 'log_files', count(*), 3 FROM log_files
UNION ALL SELECT 'log_lines', count(*), 3 FROM log_lines
UNION ALL SELECT 'loaded_files', count(*), 1 FROM loaded_files
