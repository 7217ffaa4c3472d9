"""I/O layer: table schemas, landing zone files, scratch storage and persisted tables."""
