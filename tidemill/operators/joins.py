"""Joins: size-checked broadcast lookups, shuffle lookups and time-bounded joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes of text, that a join ships to every worker on request.
BROADCAST_BYTES = 256 << 20


def fits_broadcast(dim: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether ``dim``, measured as text, is small enough to ship to every worker."""
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= limit


def lookup_join(facts: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left",
                broadcast: bool | None = None) -> DataFrame:
    """Join facts to a dimension.

    Spark chooses the join unless ``broadcast`` says otherwise: ``True`` ships the
    dimension to every worker if its measured size allows, ``False`` forces a shuffle.
    """
    if broadcast is False:
        return facts.join(dim.hint("merge"), on, how)
    return facts.join(F.broadcast(dim) if broadcast and fits_broadcast(dim) else dim, on, how)


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, within: int) -> DataFrame:
    """Inner join on key where ``|left_ts - right_ts| <= within`` (same units).

    Both sides are bucketed by ``floor(ts / within)``; the right side is copied to
    its bucket and the two neighbours, so the equi-join runs on (key, bucket) and
    a hot key is spread over its time buckets instead of pairing all its rows.
    """
    lb = left.withColumn("_b", F.floor(F.col(left_ts) / within))
    rb = (right.withColumn("_b0", F.floor(F.col(right_ts) / within))
          .withColumn("_b", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)))
          .drop("_b0"))
    cond = ((lb[left_key] == rb[right_key]) & (lb["_b"] == rb["_b"])
            & (F.abs(lb[left_ts] - rb[right_ts]) <= within))
    return lb.join(rb, cond, "inner").drop(lb["_b"]).drop(rb["_b"])


def latest_by(df: DataFrame, key: list[str] | str, order: Column | str, value_cols: list[str]
              ) -> DataFrame:
    """Per key, the values of the row with the largest ``order`` (partial-aggregated)."""
    keys = [key] if isinstance(key, str) else key
    o = F.col(order) if isinstance(order, str) else order
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), o).alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols]))
