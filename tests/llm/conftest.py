"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
