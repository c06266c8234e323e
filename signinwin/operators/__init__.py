"""DataFrame -> DataFrame operators for windowing, lateness, lookups and joins."""
