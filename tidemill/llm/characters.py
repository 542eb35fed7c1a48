"""Texts as arrays of character codes."""

from __future__ import annotations

from functools import cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)


def codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts back to back, and how many each text has."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.fromiter(map(len, texts), np.int64, len(texts))


def longer_hashes(shorter: np.ndarray | None, points: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` characters, by where it starts, from those of one character less."""
    count = max(0, len(points) - size + 1)
    ends = points[size - 1:size - 1 + count].astype(np.uint64)
    out = (ends if shorter is None else shorter[:count] + ends) * STEP
    out ^= out >> np.uint64(29)
    return out


def run_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` characters, by where it starts."""
    hashes = None
    for k in range(1, size + 1):
        hashes = longer_hashes(hashes, points, k)
    return hashes


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if chr(point).isalpha():
            lower = chr(point).lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


@cache
def spaces() -> np.ndarray:
    """For every code point whether it is white space."""
    return np.array([chr(point).isspace() for point in range(0x110000)])


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each of the stretches with these lengths; 0 for an empty one."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
