-- Per covered lecture, each attempted question token equal to its tag, averages rounded half-up to 2 places.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id), qstats AS (
  SELECT question_id, any_value(tags) AS tags, count(*) AS attempts, CAST(sum(is_correct) AS BIGINT) AS correct_attempts,
         count(elapsed_time) AS timed_attempts, CAST(sum(elapsed_time) AS BIGINT) AS total_ms
  FROM graded GROUP BY question_id), hundredths AS (
  SELECT question_id, tags,
         CASE WHEN timed_attempts > 0 THEN
           sign(total_ms) * ((2 * abs(total_ms) + 10 * timed_attempts) // (20 * timed_attempts)) END AS time_h,
         (2 * 10000 * correct_attempts + attempts) // (2 * attempts) AS correct_h
  FROM qstats),
stat_tokens AS (SELECT question_id, time_h, correct_h, unnest(string_split(tags, ';')) AS tag FROM hundredths WHERE tags IS NOT NULL),
covered AS (SELECT * FROM lectures l WHERE EXISTS (SELECT 1 FROM questions q, unnest(string_split(q.tags, ';')) u(tag) WHERE u.tag = l.tags))
SELECT c.lecture_id, s.question_id, CAST(s.time_h AS DOUBLE) / 100 AS average_time_taken, CAST(s.correct_h AS DOUBLE) / 100 AS average_correctness
FROM covered c JOIN stat_tokens s ON s.tag = c.tags
