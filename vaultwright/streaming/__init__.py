"""Structured Streaming jobs that consume the order feed as deliveries arrive."""
