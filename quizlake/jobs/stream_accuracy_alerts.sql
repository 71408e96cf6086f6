-- Days on which a student's percent correct is 20 points or more below that of all earlier days, with 20 attempts each.
WITH days AS (
  SELECT i.user_id, i.timestamp // 86400000 AS day, count(*) AS n, count(*) FILTER (WHERE i.user_answer = q.correct_answer) AS k
  FROM interactions i JOIN questions q ON i.question_id = q.question_id GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER w AS en, sum(k) OVER w AS ek FROM days
         WINDOW w AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id AS student_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, n AS attempts, CAST(100.0 AS DOUBLE) * k / n AS correctness,
       CAST(en AS BIGINT) AS earlier_attempts, CAST(100.0 AS DOUBLE) * ek / en AS earlier_correctness
FROM sums WHERE n >= 20 AND en >= 20 AND 5 * (ek * n - k * en) >= n * en
