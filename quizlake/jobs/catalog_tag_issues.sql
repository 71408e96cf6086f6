-- Question tag strings with a NULL, sentinel, repeated, empty or blank-padded token.
WITH t AS (SELECT question_id, tags, string_split(tags, ';') AS tokens FROM questions)
SELECT question_id, 'null_tags' AS issue, tags FROM t WHERE tags IS NULL
UNION ALL SELECT question_id, 'sentinel', tags FROM t WHERE list_contains(tokens, '-1')
UNION ALL SELECT question_id, 'repeated_token', tags FROM t WHERE len(list_distinct(tokens)) < len(tokens)
UNION ALL SELECT question_id, 'empty_token', tags FROM t WHERE list_contains(tokens, '')
UNION ALL SELECT question_id, 'blank_padding', tags FROM t
  WHERE len(list_filter(tokens, lambda x: regexp_matches(x, '^\s|\s$'))) > 0
