-- Sliding windows [t-5000, t] for every row and [t+1, t+5001] when non-empty, aggregated by range join.
WITH valid AS ({valid_logins}),
bounds AS (
  SELECT DISTINCT username, event_ms - 5000 AS s, event_ms AS e FROM valid
  UNION
  SELECT DISTINCT username, event_ms + 1, event_ms + 5001 FROM valid)
SELECT b.username, b.s AS window_start_ms, b.e AS window_end_ms,
       CAST(sum(v.loginattempt) AS BIGINT) AS failattemptCount, CAST(count(*) AS BIGINT) AS n_rows,
       arg_max_null(v.ipadress, v.seq) AS ipAddress
FROM bounds b JOIN valid v ON v.username = b.username AND v.event_ms BETWEEN b.s AND b.e
GROUP BY b.username, b.s, b.e
