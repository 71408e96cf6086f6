-- What the stream must converge to: the content of every attempt once.
SELECT DISTINCT user_id, timestamp, solving_id, question_id, user_answer, elapsed_time FROM interactions
