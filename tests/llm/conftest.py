import pytest
from hypothesis import settings

from pricewright.llm import documents

# Disable deadlines because concurrent Spark work makes example timings unreliable.
settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def no_broadcast(no_broadcast, monkeypatch):
    """Extend the base fixture to also disable broadcasting of findings tables."""
    monkeypatch.setattr(documents, "MAX_BROADCAST_ITEMS", -1)
