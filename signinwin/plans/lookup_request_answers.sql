-- For every answerable request, the windows of its user (or all users) starting in [from, to].
SELECT q.request_id, w.username, w.window_start_ms, w.failattemptCount, w.ipAddress
FROM ({request_bounds}) q JOIN ({restored_windows}) w
  ON (q.username IS NULL OR q.username = w.username)
 AND w.window_start_ms BETWEEN q.from_ms AND q.to_ms
WHERE q.reason IS NULL
