"""Structured Streaming loads of arriving deliveries."""
