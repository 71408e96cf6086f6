-- Study sessions per student, split where more than 30 minutes pass between rows.
WITH marked AS (
  SELECT user_id, timestamp, interaction_id,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, interaction_id) <= 1800000 THEN 0 ELSE 1 END AS s
  FROM interactions),
numbered AS (
  SELECT user_id, timestamp,
         sum(s) OVER (PARTITION BY user_id ORDER BY timestamp, interaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked)
SELECT user_id AS student_id, CAST(session_no AS INTEGER) AS session_no, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
       count(*) AS attempts
FROM numbered GROUP BY ALL
