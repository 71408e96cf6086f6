-- Distinct (lecture, video length) of lectures whose tag no catalog question token equals.
WITH tokens AS (
  SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL)
SELECT DISTINCT lecture_id, video_length FROM lectures l WHERE NOT EXISTS (SELECT 1 FROM tokens t WHERE t.tag = l.tags)
