"""Readers for the landed tables, raw topic frames, JSON lines and change logs, plus sinks."""
