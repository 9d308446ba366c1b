"""Data sources and sinks: input tables, the store, landing files and external systems."""
