-- Per student, the three tags with most wrong answers (ties by tag) and the lectures with that tag.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.solving_id, i.question_id, i.user_answer, i.elapsed_time,
         q.correct_answer, q.tags, q.part, q.bundle_id,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id), topics AS (
  SELECT DISTINCT question_id, tag FROM (SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL) x
  WHERE tag <> ''),
per_tag AS (SELECT g.user_id, t.tag, count(*) AS wrong_attempts FROM graded g JOIN topics t USING (question_id)
            WHERE g.user_answer <> g.correct_answer GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY wrong_attempts DESC, tag ASC) AS tag_rank FROM per_tag),
teaching AS (SELECT tags AS tag, list_sort(list(lecture_id)) AS lecture_ids FROM lectures GROUP BY tags)
SELECT r.user_id AS student_id, CAST(r.tag_rank AS INTEGER) AS tag_rank, r.tag, r.wrong_attempts,
       coalesce(l.lecture_ids, CAST([] AS VARCHAR[])) AS lecture_ids
FROM ranked r LEFT JOIN teaching l ON l.tag = r.tag WHERE r.tag_rank <= 3
