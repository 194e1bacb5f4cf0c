"""Structured Streaming jobs whose persisted results stay correct across restarts, replays and late data."""
