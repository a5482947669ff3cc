"""Shared fixtures for the corpus operator tests."""

import pytest

from playmeter.llm import frames
from playmeter.operators import lookup


@pytest.fixture
def beyond_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-table code paths: disable broadcasts and salt keys with 20 or more rows."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "MAX_UNSPLIT_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 19)
