-- The windows of user admin whose start lies in [08:30:00.000Z, 08:40:00.000Z], oldest first.
SELECT username, window_start_ms, failattemptCount, ipAddress FROM ({restored_windows})
WHERE username = 'admin'
  AND window_start_ms BETWEEN epoch_ms(TIMESTAMP '2026-11-02 08:30:00') AND epoch_ms(TIMESTAMP '2026-11-02 08:40:00')
ORDER BY window_start_ms
