-- Epoch-aligned 10-second window of every valid row.
SELECT seq, username, event_ms, event_ms - (event_ms % 10000) AS window_start_ms,
       event_ms - (event_ms % 10000) + 10000 AS window_end_ms
FROM ({valid_logins})
