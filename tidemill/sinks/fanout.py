"""Send one result to several labelled outputs as (is-add, row) changes."""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Output = Callable[[DataFrame], None]


def as_changes(df: DataFrame, kind: str = "kind") -> DataFrame:
    """Changelog rows as ``(is_add, row)``: additions (+I, +U) are true, retractions false."""
    payload = [c for c in df.columns if c != kind]
    return df.select(F.col(kind).startswith("+").alias("is_add"), F.struct(*payload).alias("row"))


def fan_out(changes: DataFrame, outputs: dict[str, Output]) -> None:
    """Compute ``changes`` once and hand it to every output under its label.

    The result is persisted (memory and disk, so a lost executor recomputes
    only its own blocks) for the duration of the writes and released after.
    """
    cached = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for label, output in outputs.items():
            output(cached.withColumn("label", F.lit(label)))
    finally:
        cached.unpersist()


def console_output() -> Output:
    """Print every row as JSON, fetching one partition at a time."""

    def write(df: DataFrame) -> None:
        for (line,) in df.select(F.to_json(F.struct(*df.columns))).toLocalIterator():
            print(line)

    return write


def files_output(path: str, fmt: str = "json", mode: str = "append") -> Output:
    return lambda df: df.write.mode(mode).format(fmt).save(path)
