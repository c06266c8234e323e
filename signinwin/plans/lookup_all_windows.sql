-- All users' windows whose start lies in [08:30:00.000Z, 08:40:00.000Z].
SELECT username, window_start_ms, failattemptCount, ipAddress FROM ({restored_windows})
WHERE window_start_ms BETWEEN epoch_ms(TIMESTAMP '2026-11-02 08:30:00') AND epoch_ms(TIMESTAMP '2026-11-02 08:40:00')
