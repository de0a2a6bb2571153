"""Helpers shared by the corpus operators."""
