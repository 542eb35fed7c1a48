"""Exact nearest neighbours by inner product, as a block matrix join.

Queries and vectors are dealt into blocks of bounded size, and every pair of
blocks is one tile.  A tile multiplies the vectors' int8 codes.  The product of two
codes misses the true inner product by at most a bound known from the lengths of
their rounding errors, so a tile recomputes in double precision only the pairs
that may still be among a query's best.  It hands on one short sorted list per query,
and a heap per query merges the lists of all tiles.

Vectors travel in the precision they are stored in.  Each is sent once per block of
queries, and each query gets one list per block of vectors, so blocks are as large as
a task can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

# numbers in a block: 32,768 queries and 131,072 vectors of 64 components
QUERY_BLOCK_NUMBERS = 2**21
VECTOR_BLOCK_NUMBERS = 2**23
QUERIES_PER_MERGE = 2_048


class Codes:
    """int8 codes of vectors (one per row) with what bounds their error."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        self.codes = np.rint(vectors / self.scale).astype(np.int8)
        rounded = self.codes * self.scale
        self.size = np.linalg.norm(vectors, axis=1)
        self.rounded_size = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(vectors - rounded, axis=1)


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, row of the vector and inner product of each query's k best in one tile.

    Ties go to the smaller id; a vector with the query's own id is passed over.
    """
    q, v = Codes(queries), Codes(vectors)
    found: list[tuple[np.ndarray, ...]] = []
    # float32 holds sums of int8 products exactly up to 1,040 dimensions
    kind = np.float32 if queries.shape[1] <= 1_040 else np.float64
    right = v.codes.astype(kind).T
    step = max(1, 2**21 // len(ids))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        about = (q.codes[part].astype(kind) @ right).astype(np.float64) * q.scale[part] * v.scale.T
        slack = (np.outer(q.rounded_size[part], v.error) + np.outer(q.error[part], v.size)) * (1 + 1e-9)
        slack += 1e-12 * np.outer(q.size[part], v.size)
        own = query_ids[part, None] == ids[None, :]
        low = np.where(own, -np.inf, about - slack)
        sure = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(low), -np.inf)
        row, column = np.nonzero((about + slack >= sure[:, None]) & ~own)
        row = row + start
        score = np.empty(len(row))
        for at in range(0, len(row), 200_000):
            pairs = slice(at, at + 200_000)
            score[pairs] = np.einsum("ij,ij->i", queries[row[pairs]], vectors[column[pairs]])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[keep], column[keep], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def merged(lists: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The ``k`` best of all lists of each query, kept in one heap per query while reading."""
    heaps: dict[int, list[tuple[float, int]]] = {}
    for batch in lists:
        for query, ids, scores in zip(*[batch[name].to_pylist() for name in ("query_id", "ids", "scores")], strict=True):
            heap = heaps.setdefault(query, [])
            for found in zip(scores, ids, strict=True):
                item = (found[0], -found[1])
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
                else:
                    break  # the rest of the list is no better
    rows = [(query, rank, -minus_id, score) for query, heap in heaps.items()
            for rank, (score, minus_id) in enumerate(sorted(heap, reverse=True), 1)]
    columns = zip(*rows) if rows else ([], [], [], [])
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      names=["query_id", "rank", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other rows by largest inner product in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties in order
    of id.  Queries are the rows of ``vectors`` where ``is_query`` holds.
    Vectors that are null, empty or all zero, or that hold a null or a non-finite
    number, take no part, nor do rows without an id; of rows with the same id, the one
    with the greatest vector does.  A query meets only vectors of its own dimension.
    Other columns are not read.
    """
    kind = "float" if isinstance(vectors.schema[vector_col].dataType.elementType, FloatType) else "double"
    value = F.col(vector_col).cast(f"array<{kind}>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("q")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))
    total, asked, width = usable.agg(F.count("*"), F.count_if("q"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    # small tables are cut finer, so that several tasks share the work
    per_block = min(max(1, VECTOR_BLOCK_NUMBERS // width), 1 + int(32 * total**0.5))
    row_blocks, query_blocks = -(-total // per_block) or 1, -(-asked * width // QUERY_BLOCK_NUMBERS) or 1
    rows = usable.groupBy("id").agg(F.max("v").alias("v"), F.max("q").alias("q")).withColumn("d", F.size("v"))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Deal one side into its blocks and send each to all blocks of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    tile = ["d", "row_block", "query_block"]
    asking = dealt(rows.where("q").drop("q"), "query_block", query_blocks, "row_block", row_blocks)
    offered = dealt(rows.drop("q"), "row_block", row_blocks, "query_block", query_blocks)
    # columns of their own: Spark drops those that both sides of a cogroup share
    offered = offered.select(*[F.col(name).alias(name) for name in offered.columns])

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)

    def search(queries: pa.Table, offers: pa.Table) -> pa.Table:
        query, ids, scores, ends = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.zeros(1, np.int32)
        if len(queries) and len(offers):
            query_ids, vec_ids = queries["id"].to_numpy(), offers["id"].to_numpy()
            row, column, scores = best_in_tile(matrix(queries), query_ids, matrix(offers), vec_ids, k)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            query, ids, ends = query_ids[row[first]], vec_ids[column], np.append(first, len(row)).astype(np.int32)
        return pa.table({"query_id": query, "ids": pa.ListArray.from_arrays(ends, pa.array(ids)),
                         "scores": pa.ListArray.from_arrays(ends, pa.array(scores))})

    def merge(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield merged((batch.select(["query_id", "ids", "scores"]) for batch in lists), k)

    lists = asking.groupBy(*tile).cogroup(offered.groupBy(*tile)).applyInArrow(
        search, "query_id long, ids array<long>, scores array<double>")
    share = F.pmod(F.xxhash64("query_id"), F.lit(-(-asked // QUERIES_PER_MERGE) or 1))
    return lists.withColumn("share", share).groupBy("share").applyInArrow(
        merge, "query_id long, rank int, vec_id long, score double")
