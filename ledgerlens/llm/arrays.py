"""Numpy helpers."""

from __future__ import annotations

import numpy as np


def ranges(first: np.ndarray, lengths: np.ndarray, backwards: bool = False) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, side by side."""
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    if backwards:
        return np.repeat(first + lengths - 1, lengths) - offset
    return np.repeat(first, lengths) + offset
