"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so none uses a watermark, which would drop late rows. The cost of a
micro-batch scales with its size: it reads only its own keys from Spark's state store, or its own stocks and
weeks from a stored table, and appends its changes. Every update is idempotent, so results do not depend on
arrival order, batch boundaries, duplicate deliveries or restarts.
"""
