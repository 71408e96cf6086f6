-- Sessions of distinct attempts and lecture views, parted by more than half an hour without any.
WITH events AS (
  SELECT DISTINCT user_id, timestamp AS t, 0 AS v, solving_id, question_id, user_answer, elapsed_time FROM interactions
  UNION ALL SELECT DISTINCT user_id, watched_at, 1, NULL, lecture_id, NULL, NULL FROM lecture_views),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS is_new FROM events),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id AS student_id, min(t) AS start_ts, max(t) AS end_ts, count(*) FILTER (WHERE v = 0) AS attempts, count(*) FILTER (WHERE v = 1) AS views
FROM numbered GROUP BY user_id, session
