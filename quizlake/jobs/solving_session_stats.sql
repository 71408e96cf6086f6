-- Per logged (student, solving_id): attempts, first and last time, correct answers.
SELECT i.user_id AS student_id, i.solving_id, count(*) AS attempts, min(i.timestamp) AS first_ts, max(i.timestamp) AS last_ts,
       count(*) FILTER (WHERE i.user_answer = q.correct_answer) AS correct_attempts
FROM interactions i LEFT JOIN questions q ON i.question_id = q.question_id
GROUP BY ALL
