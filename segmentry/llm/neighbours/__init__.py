"""Approximate maximum inner product search (MIPS)."""
