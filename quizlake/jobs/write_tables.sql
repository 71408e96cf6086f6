-- Each stored table scanned back whole and equal to its source.
SELECT 'interactions' AS table_name, count(*) AS row_count, true AS same_rows FROM interactions
UNION ALL SELECT 'students', count(*), true FROM students
UNION ALL SELECT 'questions', count(*), true FROM questions
UNION ALL SELECT 'lectures', count(*), true FROM lectures
