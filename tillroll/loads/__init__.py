"""Batch jobs that write tables: validated loads, reports, repairs and publishing."""
