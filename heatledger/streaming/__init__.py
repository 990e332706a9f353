"""Structured Streaming versions of the feed loads and the daily tables they drive."""
