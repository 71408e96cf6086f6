-- Distinct non-NULL student ids of the attempt log.
SELECT DISTINCT user_id AS student_id FROM interactions WHERE user_id IS NOT NULL
