-- Groups of rows equal in everything but interaction_id, with their ids ascending.
SELECT user_id, timestamp, solving_id, question_id, user_answer, elapsed_time, count(*) AS copies,
       list_sort(list(interaction_id)) AS interaction_ids
FROM interactions GROUP BY ALL HAVING count(*) > 1
