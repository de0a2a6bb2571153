"""Readers for the platform's tables and writers for job outputs."""
