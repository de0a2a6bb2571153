"""Detect and collapse consecutively repeated word sequences in text."""
