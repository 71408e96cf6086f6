-- Pairs of different tags carried together by catalog questions.
WITH topics AS (
  SELECT DISTINCT question_id, tag FROM (SELECT question_id, unnest(string_split(tags, ';')) AS tag FROM questions WHERE tags IS NOT NULL) x
  WHERE tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM topics a JOIN topics b ON a.question_id = b.question_id AND a.tag < b.tag GROUP BY ALL
