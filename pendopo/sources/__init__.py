"""Data sources and sinks. Any Hadoop-compatible path is supported."""
