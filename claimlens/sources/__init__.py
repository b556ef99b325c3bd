"""Read input tables, persist output tables and stage intermediate results."""
