"""Structured Streaming jobs that incrementally update stored tables.

Each job owns a folder. Its `writers` method takes streaming DataFrames and returns unstarted
writers for `running.start_queries` or `running.run_available`. Its `read` returns the output table.

Rows may arrive arbitrarily late and timestamps may be mistyped by decades, so no job can use a
watermark. State that would grow unbounded without one is kept in tables rather than in the
executors' state stores, and each batch rewrites only the affected weekly partitions.
"""
