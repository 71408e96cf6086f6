-- Students with attempts or lecture views who are not in the registry, and the rows removed of each.
WITH seen AS (SELECT user_id, 1 AS a, 0 AS v FROM interactions UNION ALL SELECT user_id, 0, 1 FROM lecture_views)
SELECT user_id AS student_id, CAST(sum(a) AS BIGINT) AS attempts_removed, CAST(sum(v) AS BIGINT) AS views_removed
FROM seen WHERE user_id NOT IN (SELECT student_id FROM students) GROUP BY user_id
