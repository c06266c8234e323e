-- Per client address: rows and weight dropped by the grace rule.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid)
SELECT ipadress AS ipAddress, count(*) AS late_rows, CAST(sum(loginattempt) AS BIGINT) AS late_weight
FROM clocked
WHERE window_start_ms + 10005 <= stream_ms
GROUP BY ipadress
