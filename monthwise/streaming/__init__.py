"""Structured Streaming jobs that update tables as reports and forecasts arrive."""
