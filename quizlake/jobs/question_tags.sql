-- One row per ';' token of each question's tags, with its 1-based position.
SELECT question_id, CAST(pos AS INTEGER) AS position, tokens[pos] AS tag
FROM (SELECT question_id, string_split(tags, ';') AS tokens FROM questions WHERE tags IS NOT NULL) t,
     range(1, len(tokens) + 1) r(pos)
