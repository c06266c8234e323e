-- Unordered pairs of lookup rows with equal username or equal address; a is the smaller by (username bytes, start).
WITH r AS (
  SELECT username, window_start_ms, ipAddress FROM ({restored_windows})
  WHERE window_start_ms BETWEEN epoch_ms(TIMESTAMP '2026-11-02 08:30:00') AND epoch_ms(TIMESTAMP '2026-11-02 08:40:00'))
SELECT a.username AS a_username, a.window_start_ms AS a_window_start_ms,
       b.username AS b_username, b.window_start_ms AS b_window_start_ms,
       CASE WHEN a.username = b.username AND a.ipAddress = b.ipAddress THEN 'both'
            WHEN a.username = b.username THEN 'user' ELSE 'ip' END AS match
FROM r a JOIN r b
  ON (a.username = b.username OR a.ipAddress = b.ipAddress)
 AND (encode(a.username) < encode(b.username)
      OR (a.username = b.username AND a.window_start_ms < b.window_start_ms))
