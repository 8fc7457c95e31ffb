"""Structured Streaming loads: transcript files and the record log as streams."""
