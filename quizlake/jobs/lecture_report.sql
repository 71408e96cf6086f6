-- Per covered lecture: the rounded summary and the per-question detail listed by question id.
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
covered AS (SELECT * FROM lectures l WHERE EXISTS (SELECT 1 FROM questions q, unnest(string_split(q.tags, ';')) u(tag) WHERE u.tag = l.tags)),
detail AS (
  SELECT c.lecture_id, s.question_id, s.time_h, s.correct_h FROM covered c JOIN stat_tokens s ON s.tag = c.tags),
per_lecture AS (
  SELECT lecture_id, count(*) AS n, sum(time_h) AS ts, count(time_h) AS tn, sum(correct_h) AS cs, count(correct_h) AS cn,
         list_sort(list({'question_id': question_id, 'average_time_taken': CAST(time_h AS DOUBLE) / 100,
                         'average_correctness': CAST(correct_h AS DOUBLE) / 100})) AS questions
  FROM detail GROUP BY lecture_id)
SELECT c.lecture_id, CAST(coalesce(p.n, 0) AS BIGINT) AS total_associated_questions,
       CASE WHEN p.tn > 0 THEN sign(p.ts) * CAST((2 * abs(p.ts) + p.tn) // (2 * p.tn) AS DOUBLE) / 100 END AS overall_average_time,
       CASE WHEN p.cn > 0 THEN sign(p.cs) * CAST((2 * abs(p.cs) + p.cn) // (2 * p.cn) AS DOUBLE) / 100 END AS overall_average_correctness,
       coalesce(p.questions, []) AS questions
FROM covered c LEFT JOIN per_lecture p USING (lecture_id)
