-- Stream time reached by each clock: largest valid event_ms; last_seq over all its rows.
WITH valid AS ({valid_logins})
SELECT l.stream_partition, max(v.event_ms) AS stream_ms, CAST(count(v.seq) AS BIGINT) AS valid_rows,
       max(l.seq) AS last_seq
FROM login_events l LEFT JOIN valid v ON l.seq = v.seq
GROUP BY l.stream_partition
HAVING count(v.seq) > 0
