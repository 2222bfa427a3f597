"""Structured Streaming jobs whose results equal their batch counterparts."""
