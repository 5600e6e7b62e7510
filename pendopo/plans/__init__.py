"""Lake-wide orchestration: refreshes, catalog registration and live publishing."""
