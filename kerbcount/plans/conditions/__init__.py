"""Weather and calendar effects on traffic."""
