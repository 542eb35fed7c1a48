"""Quarantine tables: rejected input rows kept with their position for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_quarantine(rejected: DataFrame, path: str, reason: str, mode: str = "append") -> None:
    """Append rejected rows (with their seq or file/line position) and a reason."""
    (rejected.withColumn("reason", F.lit(reason))
     .withColumn("rejected_at", F.current_timestamp())
     .write.mode(mode).parquet(path))


def write_parsed(parsed, valid_path: str, quarantine_path: str, reason: str,
                 mode: str = "append") -> None:
    """Write the valid records and the quarantined lines of one decode."""
    parsed.valid.write.mode(mode).parquet(valid_path)
    write_quarantine(parsed.rejected, quarantine_path, reason, mode)
