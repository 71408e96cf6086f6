-- Rows whose timestamp is below the student's previous row in interaction id order.
SELECT interaction_id, student_id, timestamp, previous_timestamp, previous_timestamp - timestamp AS lag_ms
FROM (SELECT interaction_id, user_id AS student_id, timestamp,
             lag(timestamp) OVER (PARTITION BY user_id ORDER BY interaction_id) AS previous_timestamp
      FROM interactions) x
WHERE timestamp < previous_timestamp
