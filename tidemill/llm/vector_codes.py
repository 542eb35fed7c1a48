"""Vector compression: each part of a vector is replaced by the index of a codebook entry.

The codebooks, one per part, are fitted by a few rounds of k-means on whole numbers, so
that the same vectors always give the same codes, however they are partitioned.

The nearest entry is found by equal-average search.  Two vectors of d components whose
sums differ by g are at least g * g / d apart (squared), so the entries are sorted by
their sum and visited outward from the part's own sum, on both sides, until that bound
strictly exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, ties to the lower index, and the squared distance."""
    size = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    middle = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max // size)
    index = np.full(len(parts), len(entries))
    open_ = {1: np.arange(len(parts)), -1: np.arange(len(parts))}
    for step in range(len(entries)):
        for side, row in open_.items():
            at = middle[row] + (step if side > 0 else -1 - step)
            inside = (at >= 0) & (at < len(entries))
            row, at = row[inside], at[inside]
            near = (sums[at] - own[row]) ** 2 <= best[row] * size
            row, at = row[near], order[at[near]]
            distance = ((parts[row] - entries[at]) ** 2).sum(axis=1)
            better = (distance < best[row]) | ((distance == best[row]) & (at < index[row]))
            best[row[better]], index[row[better]] = distance[better], at[better]
            open_[side] = row
        if not len(open_[1]) and not len(open_[-1]):
            break
    return index, best


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and position, for vectors scaled by ``scale``."""
    entries: np.ndarray
    scale: int


def _usable(vectors: DataFrame, vector_col: str, columns: list[str]) -> DataFrame:
    """Vectors ``v`` that hold numbers only, as doubles, each with a struct ``row`` of some columns."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.struct(*columns).alias("row"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & ~bad)


def _of_size(vectors: DataFrame, size: int, parts: int, scale: int) -> DataFrame:
    """Vectors of ``size`` components; an error for any so large that distances would overflow."""
    limit = float(2**28 // (size // parts) // scale)
    return vectors.where(F.size("v") == size).withColumn("v", F.when(
        F.exists("v", lambda x: F.abs(x) >= limit),
        F.raise_error(F.lit(f"vector components must lie within {limit}"))).otherwise(F.col("v")))


def _whole(values: pa.ListArray, shape: tuple[int, ...], scale: int) -> np.ndarray:
    """Scaled and rounded-down components by row, part and position."""
    return np.floor(values.flatten().to_numpy() * scale).astype(np.int64).reshape(-1, *shape)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Fit a codebook of ``entries`` entries for each of ``parts`` equal parts on all vectors.

    Every component x counts as floor(scale * x).  Entries begin as the parts of the vectors
    with the smallest ids (ties in order of the vectors) and become the rounded-down means
    of the parts nearest to them; an entry without parts stays.  Vectors that are null or
    hold a null or a non-finite number take no part, nor do those with another number of
    components than most.  Without usable vectors, or where parts can't be equal, there
    are no codebooks.
    """
    usable = _usable(vectors, vector_col, [id_col])
    sizes = usable.groupBy(F.size("v").alias("size")).count().where((F.col("size") > 0) & (F.col("size") % parts == 0))
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    shape = (parts, common["size"] // parts)
    usable = _of_size(usable, common["size"], parts, scale)
    first = usable.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "v").limit(entries).select("v").toArrow()["v"]
    books = _whole(first.combine_chunks(), shape, scale).transpose(1, 0, 2)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and sum of the parts nearest to each entry, over all rows of a task."""
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            whole = _whole(batch["v"], shape, scale)
            for part, book in enumerate(books):
                index, _ = nearest_entries(whole[:, part], book)
                count[part] += np.bincount(index, minlength=len(book))
                np.add.at(total[part], index, whole[:, part])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "count": count[part, entry],
                                          "total": list(total[part, entry])})

    for _ in range(rounds):
        nearest = usable.select("v").mapInArrow(totals, "part long, entry long, count long, total array<long>")
        sums = nearest.groupBy("part", "entry").agg(
            F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[i]) for i in range(shape[1])]).alias("total"))
        new = books.copy()
        for row in sums.toLocalIterator():  # one row per entry
            new[row.part, row.entry] = np.array(row.total) // row["count"]
        books = new
    return Codebooks(books, scale)


def compress(vectors: DataFrame, codebooks: Codebooks | None, id_col: str = "vec_id",
             vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """The id, the columns in ``keep``, ``code`` (one byte per part) and ``error`` of every usable vector.

    ``error`` is the squared distance between the scaled vector and its code's entries.
    Unusable vectors (see ``learn_codebooks``) have no row; repeated ones have one each.
    """
    usable = _usable(vectors, vector_col, [id_col, *keep])
    if codebooks is None:
        return usable.limit(0).select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    books, scale = codebooks.entries, codebooks.scale
    if books.shape[1] > 256:
        raise ValueError("a code holds one byte per part, so a codebook has at most 256 entries")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch["v"], (len(books), books.shape[2]), scale)
            found = [nearest_entries(whole[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error, pa.int64())],
                names=["row", "code", "error"])

    size = len(books) * books.shape[2]
    schema = StructType([usable.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])
    return _of_size(usable, size, len(books), scale).mapInArrow(encode, schema).select("row.*", "code", "error")


def decompress(codes: DataFrame, codebooks: Codebooks, code_col: str = "code", name: str = "vector") -> DataFrame:
    """Add the vector that a code stands for: the middle of its entries' whole-number cells."""
    books = (codebooks.entries + 0.5) / codebooks.scale

    @F.arrow_udf("array<double>")
    def restore(code: pa.Array) -> pa.Array:
        return pa.array([None if c is None else books[np.arange(len(books)), list(c)].ravel() for c in code.to_pylist()],
                        pa.list_(pa.float64()))

    return codes.withColumn(name, restore(F.col(code_col)))
