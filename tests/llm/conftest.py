"""Documents made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """count made-up words drawn from a seeded generator."""

    def draw(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
        source = random.Random(seed)
        return [f"w{source.randrange(vocabulary)}" for _ in range(count)]

    return draw
