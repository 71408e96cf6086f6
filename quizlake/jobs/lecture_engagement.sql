-- Per lecture: its views, viewers, returning viewers, and attempts of a viewer while it was playing.
WITH v AS (SELECT DISTINCT * FROM lecture_views),
per_viewer AS (SELECT lecture_id, user_id, count(*) AS n FROM v GROUP BY ALL),
during AS (
  SELECT DISTINCT v.lecture_id, i.interaction_id, i.user_id
  FROM v JOIN lectures l ON l.lecture_id = v.lecture_id
  JOIN interactions i ON i.user_id = v.user_id AND i.timestamp >= v.watched_at AND i.timestamp < v.watched_at + l.video_length)
SELECT lecture_id,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM per_viewer p WHERE p.lecture_id = l.lecture_id) AS views,
       (SELECT count(*) FROM per_viewer p WHERE p.lecture_id = l.lecture_id) AS viewers,
       (SELECT count(*) FROM per_viewer p WHERE p.lecture_id = l.lecture_id AND n > 1) AS returning_viewers,
       (SELECT count(*) FROM during d WHERE d.lecture_id = l.lecture_id) AS attempts_while_playing,
       (SELECT count(DISTINCT user_id) FROM during d WHERE d.lecture_id = l.lecture_id) AS practising_viewers
FROM lectures l
