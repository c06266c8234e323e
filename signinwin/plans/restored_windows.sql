-- The window table described by the change log: latest change per key, deletes and non-objects absent.
SELECT username, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       coalesce(TRY_CAST(json_extract(value, '$.loginattempt') AS BIGINT), 0) AS failattemptCount,
       json_extract_string(value, '$.ipadress') AS ipAddress,
       json_extract_string(value, '$.timestamp') AS timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY username, window_start_ms ORDER BY "offset" DESC) AS rn
      FROM window_changelog)
WHERE rn = 1 AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
