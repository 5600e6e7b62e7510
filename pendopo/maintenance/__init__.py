"""Table maintenance without full rebuilds: upserts, change data capture and repairs."""
