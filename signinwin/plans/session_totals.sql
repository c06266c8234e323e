-- Sessions: a user's rows linked by steps of at most 5000 ms.
WITH valid AS ({valid_logins}),
marked AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY username ORDER BY event_ms, seq) <= 5000
                 THEN 0 ELSE 1 END AS is_start
  FROM valid),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY username ORDER BY event_ms, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT username, min(event_ms) AS session_start_ms, max(event_ms) AS session_end_ms,
       CAST(sum(loginattempt) AS BIGINT) AS failattemptCount, CAST(count(*) AS BIGINT) AS n_rows,
       arg_max_null(ipadress, seq) AS ipAddress, arg_max_null(timestamp, seq) AS timestamp
FROM numbered GROUP BY username, sid
