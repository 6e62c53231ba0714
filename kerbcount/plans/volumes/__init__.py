"""Traffic volume jobs: typical profiles, published totals and hourly time series."""
