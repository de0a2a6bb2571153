"""Literals for small, driver-side data such as model parameters."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is typed even when empty. It is sent as one JSON string, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
