"""Training shards that all hold the sources in the corpus's own proportions.

Each source's rows are put in a seeded random order.  A row's place in that order,
as a fraction of the source's rows, is its place in the corpus; cutting the rows
sorted by this fraction into equal runs gives every shard its share of every
source.  Both orders are built from many small ranges with known row counts, so a
source with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 50_000


def _numbered(rows: DataFrame, groups: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """Number ``rows`` from 0 within ``groups`` by (part, order), windowing one part at a time.

    Also adds ``total``, the rows of the group.
    """
    counts = rows.groupBy(*groups, part).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                           F.sum("n").over(whole).alias("total"))
    within = Window.partitionBy(*groups, part).orderBy(*order)
    return (rows.withColumn(name, F.row_number().over(within) - 1)
            .join(starts, [*groups, part])
            .withColumn(name, F.col(name) + F.col("start")).drop("start"))


def mixed_shards(df: DataFrame, shards: int, id_col: str = "doc_id", source: Column | str = "source",
                 seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps) to every row.

    Shard sizes differ by one row at most, and each source's rows spread evenly over
    the shards.  A null source is a source of its own; rows with equal ids are kept
    and placed each.  Other columns stay, but for ones named ``shard`` or ``slot``.
    With fewer rows than shards some shards stay empty.
    """
    spark = df.sparkSession
    total = df.count()
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // ROWS_PER_RANGE)
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    origin = F.coalesce((F.col(source) if isinstance(source, str) else source).cast("string"), F.lit(""))
    is_null = (F.col(source) if isinstance(source, str) else source).isNull()
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = df.select(F.struct(*kept).alias("row"), F.struct(is_null, origin).alias("source"), draw.alias("draw"))
    rows = rows.withColumn("part", F.pmod("draw", F.lit(ranges)))
    rows = _numbered(rows, ["source"], "part", ["draw", "row"], "rank")
    # each source starts at a point of its own, so that small ones don't all meet in one place
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(1 << 20)
    rows = rows.select("row", "source", ((F.col("rank") + start) / F.col("total")).alias("place"))
    rows = rows.withColumns({"part": F.floor(F.col("place") * ranges), "all": F.lit(0)})
    rows = _numbered(rows, ["all"], "part", ["place", "source", "row"], "position")
    # the first `longer` shards hold one row more than the rest
    each, longer = divmod(total, shards)
    head = longer * (each + 1)
    position = F.col("position")
    shard = F.when(position < head, F.floor(position / (each + 1))).otherwise(
        longer + F.floor((position - head) / max(each, 1)))
    slot = F.when(position < head, position % (each + 1)).otherwise((position - head) % max(each, 1))
    return rows.select("row.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
