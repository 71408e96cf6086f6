-- Number of attempts with each kind of data problem.
WITH flagged AS (
  SELECT i.*,
         NOT EXISTS (SELECT 1 FROM questions q WHERE q.question_id = i.question_id) AS unknown_question,
         NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = i.user_id) AS unknown_student
  FROM interactions i),
repeated AS (
  SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, timestamp, solving_id, question_id, user_answer, elapsed_time FROM interactions) d) AS n
  FROM interactions)
SELECT 'unknown_question' AS issue, count(*) FILTER (WHERE unknown_question) AS rows FROM flagged
UNION ALL SELECT 'unknown_student', count(*) FILTER (WHERE unknown_student) FROM flagged
UNION ALL SELECT 'no_answer', count(*) FILTER (WHERE user_answer IS NULL) FROM flagged
UNION ALL SELECT 'odd_answer', count(*) FILTER (WHERE user_answer IS NOT NULL AND user_answer NOT IN ('a', 'b', 'c', 'd')) FROM flagged
UNION ALL SELECT 'no_time', count(*) FILTER (WHERE elapsed_time IS NULL) FROM flagged
UNION ALL SELECT 'nonpositive_time', count(*) FILTER (WHERE elapsed_time <= 0) FROM flagged
UNION ALL SELECT 'over_one_hour', count(*) FILTER (WHERE elapsed_time > 3600000) FROM flagged
UNION ALL SELECT 'repeated_row', n FROM repeated
