-- Percent correct per exam part and UTC month over graded attempts.
SELECT q.part, strftime(make_timestamp(i.timestamp * 1000), '%Y-%m') AS month, count(*) AS attempts,
       count(*) FILTER (i.user_answer = q.correct_answer) AS correct_attempts,
       100.0 * count(*) FILTER (i.user_answer = q.correct_answer) / count(*) AS correctness
FROM interactions i JOIN questions q USING (question_id)
GROUP BY 1, 2
