-- Per question and UTC month: students, first-time students and their first-try accuracy.
WITH graded AS (
  SELECT question_id, user_id, strftime(make_timestamp(i.timestamp * 1000), '%Y-%m') AS month,
         coalesce(i.user_answer = q.correct_answer, false) AS correct,
         row_number() OVER (PARTITION BY question_id, user_id ORDER BY i.timestamp, interaction_id) AS try
  FROM interactions i JOIN questions q USING (question_id))
SELECT question_id, month, count(DISTINCT user_id) AS students, count(*) FILTER (try = 1) AS first_time_students,
       count(*) FILTER (try = 1) / count(DISTINCT user_id) AS first_time_share,
       count(*) FILTER (try = 1 AND correct) AS first_try_correct,
       100.0 * count(*) FILTER (try = 1 AND correct) / nullif(count(*) FILTER (try = 1), 0) AS first_try_correctness
FROM graded GROUP BY 1, 2
