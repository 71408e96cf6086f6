-- Each '.csv' log file with the id after the first 'u' plus digits in its name (NULL if none).
SELECT file_name, TRY_CAST(NULLIF(regexp_extract(file_name, 'u([0-9]+)', 1), '') AS BIGINT) AS user_id
FROM log_files WHERE suffix(file_name, '.csv')
