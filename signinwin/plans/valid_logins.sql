-- Valid logins with event_ms: the whole text is an ISO instant ending in Z,
-- names a real calendar date and time, and is not before 1970.
SELECT * FROM (
  SELECT l.*,
         epoch_ms(try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CAST(rpad(regexp_extract(timestamp, '\.(\d{1,3})', 1), 3, '0') AS BIGINT) AS event_ms
  FROM login_events l
  WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z'))
WHERE event_ms >= 0
