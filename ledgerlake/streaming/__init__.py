"""Structured Streaming loads: bronze files, history merges, daily summaries and alerts."""
