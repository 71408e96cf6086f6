-- Percent correct by attempt-number band, each student's graded attempts numbered by time then id.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id),
numbered AS (
  SELECT user_id, is_correct, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, interaction_id) AS k FROM graded),
banded AS (
  SELECT user_id, is_correct,
         CASE WHEN k <= 5 THEN k WHEN k <= 10 THEN 6 WHEN k <= 20 THEN 11 WHEN k <= 50 THEN 21
              WHEN k <= 100 THEN 51 WHEN k <= 200 THEN 101 ELSE 201 END AS band_start
  FROM numbered)
SELECT CAST(band_start AS INTEGER) AS band_start,
       CASE band_start WHEN 6 THEN '6-10' WHEN 11 THEN '11-20' WHEN 21 THEN '21-50' WHEN 51 THEN '51-100'
                       WHEN 101 THEN '101-200' WHEN 201 THEN '201+' ELSE CAST(band_start AS VARCHAR) END AS attempt_band,
       count(DISTINCT user_id) AS students, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
       CAST(100.0 AS DOUBLE) * sum(is_correct) / count(*) AS correctness
FROM banded GROUP BY band_start
