-- Rows whose timestamp gives no usable event time, with the reason.
SELECT seq, username, timestamp,
       CASE WHEN NOT regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z') THEN 'bad_format'
            WHEN try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_date'
            ELSE 'before_1970' END AS reason
FROM login_events
WHERE seq NOT IN (SELECT seq FROM ({valid_logins}))
