-- Each student's percent correct per exam part, side by side.
WITH graded AS (
  SELECT i.*, q.correct_answer, q.tags, q.part, CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS ok
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT user_id AS student_id,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 1) / count(*) FILTER (WHERE part = 1) AS part_1,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 2) / count(*) FILTER (WHERE part = 2) AS part_2,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 3) / count(*) FILTER (WHERE part = 3) AS part_3,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 4) / count(*) FILTER (WHERE part = 4) AS part_4,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 5) / count(*) FILTER (WHERE part = 5) AS part_5,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 6) / count(*) FILTER (WHERE part = 6) AS part_6,
       CAST(100.0 AS DOUBLE) * sum(ok) FILTER (WHERE part = 7) / count(*) FILTER (WHERE part = 7) AS part_7
FROM graded GROUP BY user_id
