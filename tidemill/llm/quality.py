"""Text quality classification with supervised subword embeddings.

Words, pairs of words and runs of characters within words are hashed to learned vectors.  A text is
the average of its vectors, and a softmax layer over that average tells its class;
both are trained together by stochastic gradient descent.  Scoring needs only what
each vector adds to the outcome, one number per hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.characters import STEP, codes, longer_hashes, spaces, sums
from tidemill.llm.lookup import in_portions

BITS = 17
BUCKETS = 1 << BITS
DIMENSIONS = 16
RUNS = (3, 4)        # characters in a subword; white space around a word counts as its edge
LABELLED_TEXTS = 5_000  # bound of the sample that the classifier is fitted on
EPOCHS = 8
BYTES_AT_ONCE = 200_000


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes (below BUCKETS), text after text, and how many each text has; once per kind of feature."""
    points, lengths = codes([f" {text} " for text in texts])
    space = spaces()[points]
    points = np.where(space, np.uint32(32), points)
    starts = np.cumsum(lengths) - lengths
    hashes = None
    for size in range(1, max(RUNS) + 1):
        hashes = longer_hashes(hashes, points, size)
        if size in RUNS:
            inside = np.ones(len(points), bool)
            inside[len(hashes):] = False
            for k in range(1, size - 1):
                inside[:-k] &= ~space[k:]
            yield _bucket(hashes[inside[:len(hashes)]]), np.add.reduceat(inside, starts, dtype=np.int64)
    change = np.flatnonzero(space[1:] != space[:-1])
    start, end = change[::2] + 1, change[1::2] + 1
    # a word is told by its length, its ends and the sum of its subwords
    total = np.append(np.uint64(0), np.cumsum(hashes))
    last = len(total) - 1
    words = total[np.minimum(end, last)] - total[np.minimum(start - 1, last)]
    edges = np.searchsorted(start, np.append(starts, len(points)))
    yield _bucket(words * STEP), np.diff(edges)
    together = np.ones(max(len(words) - 1, 0), bool)
    together[edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(words))] - 1] = False  # not across two texts
    yield _bucket((words[:-1] * np.uint64(3) + words[1:]) * STEP)[together], np.maximum(np.diff(edges) - 1, 0)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Classifier:
    """What each hash adds to the log odds of class 1, and where these start."""

    adds: np.ndarray
    start: float
    usual: float  # share of class 1, the score of a text without words

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of class 1 for each text."""
        if not texts:
            return np.empty(0)
        total, number = np.zeros((2, len(texts)))
        for hashes, counts in features(texts):
            total += sums(self.adds[hashes], counts)
            number += counts
        odds = total / np.maximum(number, 1) + self.start
        empty = np.array([not text or text.isspace() for text in texts])
        return np.where(empty, self.usual, 1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def _smallest(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers from 0 on in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def fit(texts: list[str], labels: np.ndarray, seed: int = 0) -> Classifier:
    """Train on texts with labels 0 and 1; with no texts every score is 0.5."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []  # per text the steps between its sorted hashes, how often it has each, and how many it has in all
    for k in range(0, len(texts), 200):
        kinds_of = [np.split(hashes, np.cumsum(counts)[:-1]) for hashes, counts in features(texts[k:k + 200])]
        for part in map(np.concatenate, zip(*kinds_of, strict=True)):
            kinds, seen = np.unique(part, return_counts=True)
            rows.append((_smallest(np.diff(kinds, prepend=np.int32(0))), _smallest(seen), len(part)))
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = draw.permutation(len(rows))
        k = order[step % len(rows)]
        between, seen, size = rows[k]
        kinds = np.cumsum(between, dtype=np.int64)
        share = (seen.astype(np.int64) / max(1, size)).astype(np.float32)
        mean = share @ vectors[kinds]
        out = mean @ layer + bias
        chance = np.exp(out - out.max())
        error = chance / chance.sum()
        error[labels[k]] -= 1
        rate = np.float32(0.5 * (1 - step / steps))
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= np.float32(0.1) * rate * error
        # rare hashes learn at the pace of a whole text, not of their share in it
        vectors[kinds] -= rate * np.outer(np.minimum(share * len(kinds), 4) / 4, back)
    return Classifier(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]),
                      float(np.mean(labels)) if len(labels) else 0.5)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> Classifier:
    """Fit a classifier on at most LABELLED_TEXTS whole texts, drawn by a hash of their id.

    Only rows where ``learn_from`` holds are used, and only labels 0 and 1.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = docs.where(F.lit(True) if learn_from is None else learn_from).select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    chosen = rows.select("id").join(known, "id").orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED_TEXTS)
    sample = rows.join(F.broadcast(chosen), "id").toPandas().sort_values(["id", "label"])
    return fit(sample["text"].tolist(), sample["label"].to_numpy(np.int64))


def quality(text: Column | str, classifier: Classifier, df: DataFrame) -> Column:
    """Probability that each whole text is of class 1; null reads as empty."""
    shipped = df.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shipped.value.score(part) for part in in_portions(batch, BYTES_AT_ONCE)]
            yield pa.array(np.concatenate([*parts, np.empty(0)]))

    return score.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
