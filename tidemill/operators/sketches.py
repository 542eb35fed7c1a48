"""Frequent items with a mergeable Misra-Gries summary.

Each partition summarises its values with at most ``capacity`` counters; a
counter undercounts by at most ``n_partition / (capacity + 1)``.  Summaries are
combined by a grouped sum, so the total undercount is at most
``N / (capacity + 1)``.  A second, exact pass counts only the surviving
candidates (a bounded set that is broadcast), so reported counts are exact.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merge(summary: dict, counts: pd.Series, capacity: int) -> dict:
    for item, c in counts.items():
        summary[item] = summary.get(item, 0) + int(c)
    if len(summary) > capacity:
        # Subtract the (capacity+1)-th largest counter and keep the positive rest.
        cut = sorted(summary.values(), reverse=True)[capacity]
        summary = {k: v - cut for k, v in summary.items() if v > cut}
    return summary


def misra_gries(values: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-partition summaries ``item, count`` of at most ``capacity`` rows each."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        for batch in batches:
            summary = _merge(summary, batch[column].value_counts(dropna=False), capacity)
        yield pd.DataFrame({"item": list(summary.keys()),
                            "count": pd.Series(list(summary.values()), dtype="int64")})

    return values.select(column).mapInPandas(summarise, "item string, count long")


def heavy_hitters(values: DataFrame, column: str, k: int = 100) -> DataFrame:
    """Items whose exact count is at least ``N / k`` (at most k rows), with that count.

    Every item with frequency ``>= N/k`` is returned and no other, so the result
    meets any error bound of ``N / (2k)``.
    """
    capacity = 2 * k
    total = values.count()
    if total == 0:
        return values.sparkSession.createDataFrame([], "word string, est_count long")
    estimates = (misra_gries(values, column, capacity)
                 .groupBy("item").agg(F.sum("count").alias("est")))
    # An item with frequency >= N/k keeps an estimate above N/k - N/(capacity+1).
    floor = total / k - total / (capacity + 1)
    candidates = estimates.filter(F.col("est") >= floor).select(F.col("item").alias(column))
    # The candidates' estimates sum to at most N, so there are at most N/floor of them.
    exact = (values.select(column).join(F.broadcast(candidates), column, "left_semi")
             .groupBy(column).agg(F.count(F.lit(1)).alias("est_count")))
    return exact.filter(F.col("est_count") * k >= total)
