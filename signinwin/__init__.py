"""Event-time analytics for failed sign-in attempts on Apache Spark.

The library totals failed logins per user in event-time windows, applies a
grace period to late arrivals on each stream clock, emits a window once it
closes, keeps a queryable table of open and closed windows, and answers
lookups over that table.  Every job is expressed with the DataFrame API (or
Structured Streaming) so that Catalyst plans it and it scales out with the
cluster.
"""

WINDOW_MS = 10_000
GRACE_MS = 5
RETENTION_MS = 86_400_000
LOGIN_SUBJECT = "login-value"
LOGIN_SCHEMA_ID = 1
