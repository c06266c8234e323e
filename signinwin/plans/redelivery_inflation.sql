-- Windows with accepted rows that repeat an earlier accepted one in all payload fields.
WITH valid AS ({valid_logins}),
clocked AS (
  SELECT *, event_ms - (event_ms % 10000) AS window_start_ms,
         max(event_ms) OVER (PARTITION BY stream_partition ORDER BY seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY username, ipadress, loginattempt, timestamp ORDER BY seq) AS delivery
  FROM clocked
  WHERE window_start_ms + 10005 > stream_ms)
SELECT username, window_start_ms, CAST(sum(loginattempt) AS BIGINT) AS failattemptCount,
       count(*) FILTER (WHERE delivery > 1) AS copies,
       CAST(sum(loginattempt) FILTER (WHERE delivery = 1) AS BIGINT) AS countWithoutCopies
FROM numbered
GROUP BY username, window_start_ms
HAVING copies > 0
