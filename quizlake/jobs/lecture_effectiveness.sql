-- Per watched lecture: its viewers' attempts and percent correct on its topic before and after their first view.
WITH first_views AS (
  SELECT v.user_id, l.lecture_id, l.tags AS tag, min(v.watched_at) AS watched_at
  FROM lecture_views v JOIN lectures l ON lower(trim(v.lecture_id)) = lower(trim(l.lecture_id))
  WHERE l.tags <> '-1' GROUP BY ALL),
topics AS (
  SELECT DISTINCT question_id, tag FROM (SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions) x WHERE tag <> ''),
answers AS (
  SELECT i.user_id, t.tag, i.timestamp, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id JOIN topics t ON t.question_id = q.question_id),
per_student AS (
  SELECT v.lecture_id, v.tag, v.user_id,
         count(a.ok) FILTER (WHERE a.timestamp < v.watched_at) AS nb, coalesce(sum(a.ok) FILTER (WHERE a.timestamp < v.watched_at), 0) AS kb,
         count(a.ok) FILTER (WHERE a.timestamp >= v.watched_at) AS na, coalesce(sum(a.ok) FILTER (WHERE a.timestamp >= v.watched_at), 0) AS ka
  FROM first_views v LEFT JOIN answers a ON a.user_id = v.user_id AND a.tag = v.tag GROUP BY ALL),
changes AS (SELECT *, CASE WHEN na > 0 AND nb > 0 THEN CAST(100.0 AS DOUBLE) * ka / na - CAST(100.0 AS DOUBLE) * kb / nb END AS change FROM per_student)
SELECT lecture_id, tag, count(*) AS viewers,
       sum(nb) AS attempts_before, CASE WHEN sum(nb) > 0 THEN CAST(100.0 AS DOUBLE) * sum(kb) / sum(nb) END AS correctness_before,
       sum(na) AS attempts_after, CASE WHEN sum(na) > 0 THEN CAST(100.0 AS DOUBLE) * sum(ka) / sum(na) END AS correctness_after,
       count(change) AS compared_students, avg(change) AS improvement
FROM changes GROUP BY lecture_id, tag
