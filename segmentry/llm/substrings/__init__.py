"""Substring deduplication: remove passages that already appear in an earlier document."""
