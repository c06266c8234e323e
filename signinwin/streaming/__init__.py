"""Structured Streaming jobs.

Every job runs with a checkpoint and writes its outputs per micro-batch id
(overwriting that batch's folder), so a retried or restarted batch leaves the
same result.  Readers resolve the latest value per key from those folders.
"""
