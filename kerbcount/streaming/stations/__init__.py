"""Per-station streaming analyses."""
