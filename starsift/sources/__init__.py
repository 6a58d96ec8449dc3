"""Data sources and sinks: input tables, CSV exports and persisted tables."""
