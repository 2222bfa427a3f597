"""Readers, payload and series codecs, and table writers."""
