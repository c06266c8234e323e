-- Per client address over accepted rows: weight, rows, distinct users and user windows, first and last event.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid)
SELECT ipadress AS ipAddress, CAST(sum(loginattempt) AS BIGINT) AS failattemptCount,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT username) AS BIGINT) AS n_users,
       CAST(count(DISTINCT (username, window_start_ms)) AS BIGINT) AS n_user_windows,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM clocked
WHERE window_start_ms + 10005 > stream_ms
GROUP BY ipadress
