"""Structured Streaming jobs that monitor a directory and incrementally update a table.

Each ``start_*`` function returns the running query. No watermark is set, because late data must never
be dropped. Batching, arrival order and restarts do not affect the final table.
"""
