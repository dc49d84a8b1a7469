"""Structured Streaming: ingesting arrivals as they are registered."""
