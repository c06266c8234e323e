-- Valid rows whose window had closed past the grace when they arrived.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid)
SELECT seq, username, event_ms, window_start_ms, stream_ms,
       stream_ms - (window_start_ms + 10000) - 5 AS overdue_ms, loginattempt
FROM clocked
WHERE window_start_ms + 10005 <= stream_ms
