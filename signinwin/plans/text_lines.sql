-- LoginFailCount(user,count,ip) for every restored window.
SELECT username, window_start_ms,
       'LoginFailCount(' || username || ',' || CAST(failattemptCount AS VARCHAR) || ',' || ipAddress || ')' AS line
FROM ({restored_windows})
