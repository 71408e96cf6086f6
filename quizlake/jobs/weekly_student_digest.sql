-- Per student and week: attempts, percent correct and its change, the topic with most wrong answers, lectures watched.
WITH graded AS (
  SELECT i.*, q.correct_answer, q.tags, q.part, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
answers AS (SELECT user_id, CAST(date_trunc('week', epoch_ms(timestamp)) AS DATE) AS week, ok, tags, user_answer <> correct_answer AS wrong FROM graded),
scores AS (SELECT user_id, week, count(*) AS attempts, CAST(100.0 AS DOUBLE) * sum(ok) / count(*) AS correctness FROM answers GROUP BY ALL),
tokens AS (SELECT user_id, week, unnest(list_distinct(string_split(tags, ';'))) AS tag FROM answers WHERE wrong),
missed AS (SELECT user_id, week, tag, count(*) AS n FROM tokens WHERE tag <> '' GROUP BY user_id, week, tag),
ranked AS (SELECT user_id, week, tag, row_number() OVER (PARTITION BY user_id, week ORDER BY n DESC, tag) AS place FROM missed),
watched AS (SELECT user_id, CAST(date_trunc('week', epoch_ms(watched_at)) AS DATE) AS week, count(DISTINCT lecture_id) AS n FROM lecture_views GROUP BY ALL)
SELECT s.user_id AS student_id, s.week AS week_start, attempts, correctness,
       correctness - lag(correctness) OVER (PARTITION BY s.user_id ORDER BY s.week) AS change, r.tag AS weakest_tag, coalesce(w.n, 0) AS lectures_watched
FROM scores s LEFT JOIN ranked r ON r.user_id = s.user_id AND r.week = s.week AND r.place = 1
LEFT JOIN watched w ON w.user_id = s.user_id AND w.week = s.week
