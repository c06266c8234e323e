-- The window table over arrivals up to the lower median seq.
WITH cutoff AS (
  SELECT seq AS c FROM login_events ORDER BY seq
  LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM login_events)),
valid AS (SELECT * FROM ({valid_logins}) WHERE seq <= (SELECT c FROM cutoff)),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms,
         max(event_ms) OVER (PARTITION BY stream_partition) AS final_ms
  FROM valid)
SELECT username, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       CAST(sum(loginattempt) AS BIGINT) AS failattemptCount,
       arg_max_null(ipadress, seq) AS ipAddress, arg_max_null(timestamp, seq) AS timestamp,
       bool_or(window_start_ms + 10005 <= final_ms) AS is_final
FROM clocked
WHERE window_start_ms + 10005 > stream_ms
GROUP BY username, window_start_ms
