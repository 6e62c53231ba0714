"""Data quality jobs: duplicates, gaps, and stuck or drifting counters."""
