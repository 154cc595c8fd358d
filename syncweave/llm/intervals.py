"""Merge repeated stretches of a text into maximal intervals."""

from __future__ import annotations

import numpy as np


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a stretch of ``size`` from one of ``starts``."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0


def intervals(mask: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of set positions."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]
