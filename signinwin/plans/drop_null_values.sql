-- Changes that carry a value, one row per change.
SELECT DISTINCT "partition", "offset", username, window_start_ms, value
FROM window_changelog WHERE value IS NOT NULL
