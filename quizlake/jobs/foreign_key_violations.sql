-- Attempts naming an unknown student or an unknown question (exact comparison; NULL passes).
SELECT interaction_id, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value FROM interactions i
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = i.user_id)
UNION ALL
SELECT interaction_id, 'question_id', question_id FROM interactions i
WHERE question_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.question_id = i.question_id)
