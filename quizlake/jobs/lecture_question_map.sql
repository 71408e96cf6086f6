-- Every lecture with each matching question token; a NULL question when none matches.
WITH tokens AS (
  SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL)
SELECT l.lecture_id, l.tags, l.video_length, t.question_id
FROM lectures l LEFT JOIN tokens t ON l.tags = t.tag
