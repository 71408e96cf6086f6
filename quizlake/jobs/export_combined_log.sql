-- The attempt table as read back from the combined log: ids become the 1-based position in id order.
SELECT row_number() OVER (ORDER BY interaction_id) AS interaction_id, user_id, timestamp, solving_id, question_id, user_answer, elapsed_time
FROM interactions
