-- Mean position of a student's right answers by answer time among all right answers to the question.
WITH timed AS (
  SELECT i.user_id, cume_dist() OVER (PARTITION BY question_id ORDER BY elapsed_time) AS position
  FROM interactions i JOIN questions q USING (question_id)
  WHERE i.user_answer = q.correct_answer AND elapsed_time IS NOT NULL)
SELECT user_id AS student_id, count(*) AS correct_timed_attempts, avg(position) AS mean_speed_position
FROM timed GROUP BY 1
