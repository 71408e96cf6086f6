-- The registry upserted with the log's students: 'existing' if already registered, else 'new'.
SELECT student_id, 'existing' AS status FROM (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL) s
UNION ALL
SELECT DISTINCT user_id, 'new' FROM interactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
