"""Dense positions in a global sort order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(df: DataFrame, group: str, order: list[str], name: str = "pos",
                      partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group in ``order``.

    ``row_number`` over a window partitioned by the group would sort a whole
    group in one task.  Instead the rows are range-partitioned on
    ``(group, order)`` (Spark samples the keys to pick balanced bounds), each
    range partition numbers its own rows, and a per-partition count gives each
    partition's starting offset inside its group.  ``order`` should end in a
    unique column so that a run of equal values can still be split.
    """
    # An explicit partition count keeps adaptive execution from coalescing this
    # shuffle, so both branches below see the same partition numbers.
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Naming every column in the shuffle keeps both branches from dropping some,
    # which would give each a shuffle and range bounds of its own.
    ranged = df.repartitionByRange(n, group, *order, F.struct(*df.columns))
    tagged = ranged.withColumn("_part", F.spark_partition_id())
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)) - 1)
    counts = tagged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        group, "_part",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (local.join(offsets, [group, "_part"], "left")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
