"""Data sources: the input tables, the order topic and a load generator."""
