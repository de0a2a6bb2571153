"""Shared utilities that keep the other operators distributed, even under heavy key skew."""
