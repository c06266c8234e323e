-- Latest change per partition and key, deletions kept.
SELECT "partition", "offset", username, window_start_ms, value
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", username, window_start_ms ORDER BY "offset" DESC) AS rn
      FROM window_changelog)
WHERE rn = 1
