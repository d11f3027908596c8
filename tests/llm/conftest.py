import pytest

from shelfwatch.llm import tables


@pytest.fixture
def no_broadcasts(spread_out, monkeypatch):
    """Disable broadcast joins to exercise the shuffle path used for large tables."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
