-- Values longer than their declared width: answers 1 character, other strings 255.
SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS key_value, c AS column_name, CAST(n AS INTEGER) AS length
FROM (SELECT interaction_id, 'question_id' AS c, length(question_id) AS n, 255 AS w FROM interactions
      UNION ALL SELECT interaction_id, 'user_answer', length(user_answer), 1 FROM interactions) x WHERE n > w
UNION ALL
SELECT 'questions', question_id, c, CAST(n AS INTEGER)
FROM (SELECT question_id, 'question_id' AS c, length(question_id) AS n, 255 AS w FROM questions
      UNION ALL SELECT question_id, 'bundle_id', length(bundle_id), 255 FROM questions
      UNION ALL SELECT question_id, 'explanation_id', length(explanation_id), 255 FROM questions
      UNION ALL SELECT question_id, 'correct_answer', length(correct_answer), 1 FROM questions
      UNION ALL SELECT question_id, 'tags', length(tags), 255 FROM questions) x WHERE n > w
UNION ALL
SELECT 'lectures', lecture_id, c, CAST(n AS INTEGER)
FROM (SELECT lecture_id, 'lecture_id' AS c, length(lecture_id) AS n, 255 AS w FROM lectures
      UNION ALL SELECT lecture_id, 'tags', length(tags), 255 FROM lectures) x WHERE n > w
