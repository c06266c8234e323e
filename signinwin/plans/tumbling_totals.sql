-- Per user and 10-second window over all valid rows, no late drop.
SELECT username, event_ms - (event_ms % 10000) AS window_start_ms,
       event_ms - (event_ms % 10000) + 10000 AS window_end_ms,
       CAST(sum(loginattempt) AS BIGINT) AS failattemptCount, CAST(count(*) AS BIGINT) AS n_rows,
       arg_max_null(ipadress, seq) AS ipAddress, arg_max_null(timestamp, seq) AS timestamp
FROM ({valid_logins})
GROUP BY 1, 2
