"""Values that a task works out once for each distinct piece of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Remembered(dict):
    """Maps strings to what ``work`` makes of them, for many texts of one task.

    The first ``limit`` strings stay.  Later ones are worked out for the texts at
    hand and then forgotten, so memory is bounded and common words, which come
    early, are done once.
    """

    def __init__(self, work: Callable[[list[str]], Iterable], limit: int) -> None:
        super().__init__()
        self.work, self.limit, self.passing = work, limit, []

    def learn(self, strings: set[str]) -> None:
        """Make sure that all these strings can be looked up until the next call."""
        for string in self.passing:
            del self[string]
        new = [string for string in strings if string not in self]
        if new:
            self.update(zip(new, self.work(new), strict=True))
        self.passing = new if len(self) > self.limit else []


def in_portions(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` bytes; null reads as empty."""
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), ["text"], size):
        yield strings(part["text"])


def slices(batch: pa.RecordBatch, texts: list[str], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, in batches whose ``texts`` columns hold about ``size`` bytes."""
    held = sum(pc.fill_null(pc.binary_length(batch[name]), 0).to_numpy().astype(np.int64) for name in texts)
    part = np.cumsum(held) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def strings(column: pa.Array) -> list[str]:
    """Texts of a column; null reads as empty."""
    return [text or "" for text in column.to_pylist()]
