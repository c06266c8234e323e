-- Late rows, the windows they are missing from and open windows, for several grace periods.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) + 10000 AS window_end_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms,
         max(event_ms) OVER (PARTITION BY stream_partition) AS final_ms
  FROM valid),
judged AS (
  SELECT *, window_end_ms + grace_ms <= stream_ms AS late, window_end_ms + grace_ms > final_ms AS still_open
  FROM clocked, (SELECT unnest([5, 1000, 10000, 60000, 600000]) AS grace_ms))
SELECT CAST(grace_ms AS BIGINT) AS grace_ms, count(*) FILTER (WHERE late) AS late_rows,
       CAST(coalesce(sum(loginattempt) FILTER (WHERE late), 0) AS BIGINT) AS late_weight,
       count(DISTINCT (username, window_end_ms)) FILTER (WHERE late) AS short_windows,
       count(DISTINCT (username, window_end_ms)) FILTER (WHERE still_open AND NOT late) AS open_windows
FROM judged
GROUP BY grace_ms
