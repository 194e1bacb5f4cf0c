"""Column expressions for order records, timestamps, access logs, user agents and text."""
