"""Jobs on uploaded history files: reports, ingestion and the keyed archive."""
