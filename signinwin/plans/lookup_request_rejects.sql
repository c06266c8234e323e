-- Requests that cannot be answered: a bound missing or not a valid instant.
SELECT request_id, reason, range_from, range_to FROM ({request_bounds}) WHERE reason IS NOT NULL
