-- The window's running total after each accepted arrival.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid)
SELECT seq, username, window_start_ms,
       CAST(sum(loginattempt) OVER (PARTITION BY username, window_start_ms ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS failattemptCount,
       ipadress AS ipAddress, timestamp
FROM clocked
WHERE window_start_ms + 10005 > stream_ms
