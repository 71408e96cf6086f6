-- Lectures whose whole tag string equals some catalog question token.
WITH tokens AS (
  SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL)
SELECT * FROM lectures l WHERE EXISTS (SELECT 1 FROM tokens t WHERE t.tag = l.tags)
