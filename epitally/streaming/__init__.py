"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a dedicated ``folder`` for its checkpoint, logs and
rejected rows, and returns the started query. Late data is never dropped, and the output tables
are the same regardless of micro-batch boundaries or restarts.
"""
