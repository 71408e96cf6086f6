-- Names of the loadable log files with at least one parsed attempt.
WITH csv_files AS (
  SELECT file_name, TRY_CAST(NULLIF(regexp_extract(file_name, 'u([0-9]+)', 1), '') AS BIGINT) AS user_id
  FROM log_files WHERE suffix(file_name, '.csv')),
files AS (SELECT * FROM csv_files WHERE user_id IS NOT NULL),
stripped AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM log_lines),
headers AS (SELECT file_name, string_split(body, ',') AS header FROM stripped WHERE line_no = 1),
split_lines AS (
  SELECT s.file_name, s.line_no, s.line, f.user_id, h.header, string_split(s.body, ',') AS fields
  FROM stripped s JOIN files f USING (file_name) LEFT JOIN headers h USING (file_name)
  WHERE s.line_no > 1),
bound AS (
  SELECT file_name, line_no, line, user_id, len(fields) AS n,
         fields[list_position(header, 'timestamp')] AS ts, fields[list_position(header, 'solving_id')] AS sid,
         fields[list_position(header, 'question_id')] AS qid, fields[list_position(header, 'user_answer')] AS ans,
         fields[list_position(header, 'elapsed_time')] AS el
  FROM split_lines),
parsed AS (
  SELECT file_name, line_no, line, user_id,
         TRY_CAST(ts AS BIGINT) AS timestamp, TRY_CAST(sid AS INTEGER) AS solving_id, NULLIF(qid, '') AS question_id,
         NULLIF(ans, '') AS user_answer,
         CASE WHEN el = '' THEN NULL ELSE TRY_CAST(regexp_replace(el, '\.0$', '') AS INTEGER) END AS elapsed_time,
         CASE WHEN n <> 5 THEN 'field_count'
              WHEN NOT coalesce(regexp_full_match(ts, '-?[0-9]+'), false) OR TRY_CAST(ts AS BIGINT) IS NULL
                OR NOT coalesce(regexp_full_match(sid, '-?[0-9]+'), false) OR TRY_CAST(sid AS INTEGER) IS NULL
                OR NOT (el = '' OR (coalesce(regexp_full_match(el, '-?[0-9]+(\.0)?'), false)
                                    AND TRY_CAST(regexp_replace(el, '\.0$', '') AS INTEGER) IS NOT NULL))
              THEN 'bad_number' END AS reason
  FROM bound),
good AS (SELECT * FROM parsed WHERE reason IS NULL)
SELECT DISTINCT file_name FROM good
