-- The attempt table keeping the smallest interaction id of each group of equal rows.
SELECT min(interaction_id) AS interaction_id, user_id, timestamp, solving_id, question_id, user_answer, elapsed_time
FROM interactions GROUP BY user_id, timestamp, solving_id, question_id, user_answer, elapsed_time
