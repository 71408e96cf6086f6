-- Per question: mean seconds of right answers and of wrong ones (both answers present), known times only.
WITH graded AS (
  SELECT i.interaction_id, i.user_id, i.timestamp, i.question_id, i.user_answer, i.elapsed_time, q.correct_answer,
         CASE WHEN i.user_answer = q.correct_answer THEN 1 ELSE 0 END AS is_correct
  FROM interactions i JOIN questions q ON i.question_id = q.question_id)
SELECT question_id,
       count(*) FILTER (WHERE is_correct = 1 AND elapsed_time IS NOT NULL) AS right_timed,
       CASE WHEN count(*) FILTER (WHERE is_correct = 1 AND elapsed_time IS NOT NULL) > 0 THEN
         CAST(sum(elapsed_time) FILTER (WHERE is_correct = 1) AS BIGINT)
         / count(*) FILTER (WHERE is_correct = 1 AND elapsed_time IS NOT NULL) / 1000 END AS right_seconds,
       count(*) FILTER (WHERE user_answer <> correct_answer AND elapsed_time IS NOT NULL) AS wrong_timed,
       CASE WHEN count(*) FILTER (WHERE user_answer <> correct_answer AND elapsed_time IS NOT NULL) > 0 THEN
         CAST(sum(elapsed_time) FILTER (WHERE user_answer <> correct_answer) AS BIGINT)
         / count(*) FILTER (WHERE user_answer <> correct_answer AND elapsed_time IS NOT NULL) / 1000 END AS wrong_seconds
FROM graded GROUP BY question_id
