-- 5-second windows every 4 seconds: each row in the windows starting at k*4000 that contain it.
WITH valid AS ({valid_logins}),
w AS (
  SELECT v.*, s.start AS window_start_ms
  FROM valid v, (SELECT unnest([0, 1]) AS i) k,
       LATERAL (SELECT (v.event_ms - (v.event_ms % 4000)) - k.i * 4000 AS start) s
  WHERE s.start + 5000 > v.event_ms)
SELECT username, window_start_ms, window_start_ms + 5000 AS window_end_ms,
       CAST(sum(loginattempt) AS BIGINT) AS failattemptCount,
       arg_max_null(ipadress, seq) AS ipAddress, arg_max_null(timestamp, seq) AS timestamp
FROM w GROUP BY username, window_start_ms
