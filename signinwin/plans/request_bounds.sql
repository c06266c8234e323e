-- Logged requests with parsed bounds; a bound is valid in the event-time form (ISO, Z, real, not before 1970).
SELECT *, 
       CASE WHEN range_from IS NULL OR range_to IS NULL THEN 'missing_bound'
            WHEN from_ms IS NULL OR to_ms IS NULL OR from_ms < 0 OR to_ms < 0 THEN 'bad_bound' END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(range_from, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         THEN epoch_ms(try_strptime(substr(range_from, 1, 19), '%Y-%m-%dT%H:%M:%S'))
              + CAST(rpad(regexp_extract(range_from, '\.(\d{1,3})', 1), 3, '0') AS BIGINT) END AS from_ms,
    CASE WHEN regexp_full_match(range_to, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         THEN epoch_ms(try_strptime(substr(range_to, 1, 19), '%Y-%m-%dT%H:%M:%S'))
              + CAST(rpad(regexp_extract(range_to, '\.(\d{1,3})', 1), 3, '0') AS BIGINT) END AS to_ms
  FROM lookup_requests)
