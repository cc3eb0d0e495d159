"""Structured Streaming jobs. Each processes the available data and stops; rerun it to resume."""
