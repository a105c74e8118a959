"""Structured Streaming versions of topic tagging and mentor-note ingestion."""
