"""Feed-level streaming jobs: ingestion, cleaning and health monitoring."""
