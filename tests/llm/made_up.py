"""Texts made up for the tests."""

from __future__ import annotations

import random


def sentence(seed: int, n: int) -> str:
    """Made-up words; the same seed gives the same text."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeinorst", k=r.randint(2, 9))) for _ in range(n))
