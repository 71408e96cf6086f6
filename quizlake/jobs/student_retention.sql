-- Students active in each month since the month they began in.
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(timestamp * 1000)) AS month FROM interactions),
began AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS start FROM months),
sizes AS (SELECT start, count(DISTINCT user_id) AS cohort_size FROM began GROUP BY 1)
SELECT strftime(start, '%Y-%m') AS cohort_month, date_diff('month', start, month)::INT AS months_since, cohort_size,
       count(*) AS active_students, 100.0 * count(*) / cohort_size AS retention
FROM began JOIN sizes USING (start) GROUP BY start, month, cohort_size
