"""Licence notice detection in document text."""
