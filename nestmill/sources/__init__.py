"""Data sources and sinks: input tables, files, web APIs and the warehouse."""
