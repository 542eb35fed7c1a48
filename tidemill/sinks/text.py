"""Text sinks: delimited lines per partition and content-routed folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delimited(cols: list[str], sep: str = "\t", null_text: str = "null"):
    """One text column joining ``cols`` with ``sep``; NULL is written as ``null_text``.

    ``concat_ws`` would skip NULL fields and shift the columns, so they are filled first.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols])


def write_lines(df: DataFrame, path: str, cols: list[str], sep: str = "\t",
                mode: str = "errorifexists", partitions: int | None = None,
                null_text: str = "null") -> None:
    """Write one text line per row, fields joined by ``sep``, one file per partition."""
    out = df.select(delimited(cols, sep, null_text).alias("value"))
    if partitions:
        out = out.repartition(partitions)
    out.write.mode(mode).text(path)


def write_routed(df: DataFrame, path: str, route: str, line: str, order: list[str],
                 mode: str = "errorifexists") -> None:
    """Write each route to its own folder (``route=<name>``), lines in sorted order.

    Rows are range-partitioned on (route, order...) and sorted within partitions,
    so part files of one route hold consecutive, sorted runs of lines.
    """
    (df.repartitionByRange(route, *order)
       .sortWithinPartitions(route, *order)
       .select(route, F.col(line).alias("value"))
       .write.mode(mode).partitionBy(route).text(path))
