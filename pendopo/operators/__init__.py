"""Domain-agnostic DataFrame operators that take their column names as parameters.

Each is designed for skewed data, so that a hot key doesn't end up in a single task.
"""
