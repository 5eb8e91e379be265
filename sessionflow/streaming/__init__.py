"""Structured Streaming jobs: sessions as a changelog, landing of topics and files."""
