-- Windows with accepted rows that have not closed by the end of the input.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms,
         max(event_ms) OVER (PARTITION BY stream_partition) AS final_ms
  FROM valid)
SELECT username, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       CAST(sum(loginattempt) AS BIGINT) AS failattemptCount,
       arg_max_null(ipadress, seq) AS ipAddress, arg_max_null(timestamp, seq) AS timestamp
FROM clocked
WHERE window_start_ms + 10005 > stream_ms
GROUP BY username, window_start_ms
HAVING NOT bool_or(window_start_ms + 10005 <= final_ms)
