-- Accepted attempts per address and user, for addresses that name at least two users.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid)
SELECT ipadress AS ipAddress, username, CAST(sum(loginattempt) AS BIGINT) AS failattemptCount,
       count(*) OVER (PARTITION BY ipadress) AS users
FROM clocked
WHERE window_start_ms + 10005 > stream_ms
GROUP BY ipadress, username
QUALIFY users > 1
