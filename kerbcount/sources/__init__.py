"""Data sources and sinks: input tables, shared storage, versioned tables and sockets."""
