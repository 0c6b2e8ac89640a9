"""Structured Streaming loads: every micro-batch is published and attached as its own load."""
