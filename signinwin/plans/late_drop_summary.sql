-- Per user and window: rows and weight accepted and dropped by the grace rule.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid)
SELECT username, window_start_ms,
       CAST(count(*) FILTER (WHERE window_start_ms + 10005 > stream_ms) AS BIGINT) AS accepted_rows,
       CAST(coalesce(sum(loginattempt) FILTER (WHERE window_start_ms + 10005 > stream_ms), 0) AS BIGINT) AS accepted_weight,
       CAST(count(*) FILTER (WHERE window_start_ms + 10005 <= stream_ms) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(loginattempt) FILTER (WHERE window_start_ms + 10005 <= stream_ms), 0) AS BIGINT) AS late_weight
FROM clocked
GROUP BY username, window_start_ms
