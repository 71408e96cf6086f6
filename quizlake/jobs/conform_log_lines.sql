-- Every data line of every student's log file in the stored layout, with the names of its bad values.
WITH named AS (
  SELECT file_name, line_no, CASE WHEN line LIKE '%' || chr(13) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM log_lines WHERE file_name LIKE '%.csv' AND regexp_matches(file_name, 'u[0-9]+')),
headers AS (SELECT file_name, string_split(line, ',') AS header FROM named WHERE line_no = 1),
fields AS (
  SELECT file_name, line_no, header, string_split(line, ',') AS f FROM named JOIN headers USING (file_name) WHERE line_no > 1 AND line <> ''),
raw AS (
  SELECT *, nullif(f[list_position(header, 'timestamp')], '') AS r_ts, nullif(f[list_position(header, 'solving_id')], '') AS r_sid,
         nullif(f[list_position(header, 'question_id')], '') AS r_q, nullif(f[list_position(header, 'user_answer')], '') AS r_a,
         nullif(f[list_position(header, 'elapsed_time')], '') AS r_el
  FROM fields),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(r_ts, '-?[0-9]+') THEN try_cast(r_ts AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(r_sid, '-?[0-9]+') THEN try_cast(r_sid AS INTEGER) END AS sid,
         CASE WHEN length(r_q) <= 255 THEN r_q END AS q, CASE WHEN length(r_a) <= 1 THEN r_a END AS a,
         CASE WHEN regexp_full_match(r_el, '-?[0-9]+(\.0)?') THEN try_cast(regexp_replace(r_el, '\.0$', '') AS INTEGER) END AS el
  FROM raw)
SELECT file_name, line_no, try_cast(regexp_extract(file_name, 'u([0-9]+)', 1) AS BIGINT) AS user_id, ts AS timestamp, sid AS solving_id,
       q AS question_id, a AS user_answer, el AS elapsed_time,
       list_sort(list_filter([CASE WHEN r_ts IS NOT NULL AND ts IS NULL THEN 'timestamp' END, CASE WHEN r_sid IS NOT NULL AND sid IS NULL THEN 'solving_id' END,
                              CASE WHEN r_q IS NOT NULL AND q IS NULL THEN 'question_id' END, CASE WHEN r_a IS NOT NULL AND a IS NULL THEN 'user_answer' END,
                              CASE WHEN r_el IS NOT NULL AND el IS NULL THEN 'elapsed_time' END, CASE WHEN len(f) < len(header) THEN 'missing' END,
                              CASE WHEN len(f) > len(header) THEN 'surplus' END], lambda x: x IS NOT NULL)) AS errors
FROM typed
