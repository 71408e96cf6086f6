-- The five attempts with the smallest interaction ids.
SELECT * FROM interactions ORDER BY interaction_id LIMIT 5
