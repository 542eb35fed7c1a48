"""Running (prefix) aggregates per key in arrival order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of one key to a
single task.  When one sensor, word or department carries a third of the rows
that task becomes the job.  ``prefix_scan`` splits each key's history into
blocks of arrival order:

1. a running aggregate inside each ``(key, block)`` window partition,
2. one total per ``(key, block)`` (a partial-aggregated hash aggregate),
3. a running aggregate over those block totals per key, which has one row per
   block rather than one per input row, and
4. a join of each row with the prefix of the blocks before its own.

Only associative aggregates (sum, count, max, min) can be split this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival positions per block for ``seq``-ordered inputs.  A block is the unit
# one window task sorts; 2^20 positions keep it small while leaving few enough
# blocks per key that the block-level prefix stays cheap.
DEFAULT_SEQ_SPAN = 1 << 20


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``kind`` is sum, count, max or min of ``expr``.

    ``exclusive`` gives the aggregate over the rows strictly before the current one.
    """
    name: str
    kind: str
    expr: Column
    exclusive: bool = False


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def _combine(kind: str, prefix: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        # NULL prefix = no earlier block; NULL local = no earlier row in the block.
        return (F.when(prefix.isNull(), local)
                .when(local.isNull(), prefix).otherwise(prefix + local))
    return (F.greatest if kind == "max" else F.least)(prefix, local)


def seq_block(seq: str = "seq", span: int = DEFAULT_SEQ_SPAN) -> Column:
    return F.floor(F.col(seq) / F.lit(span)).cast("bigint")


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                blocks: list[Column]) -> DataFrame:
    """Add one column per ``Scan``: its running value per key in ``order``.

    ``blocks`` are coarse, order-preserving expressions of the ordering columns
    (for example ``seq div 2^20``); rows of one key and block are scanned
    together, and earlier blocks contribute through a per-block prefix.
    """
    bcols = [f"_blk{i}" for i in range(len(blocks))]
    # The keys travel as one struct: a struct is never NULL and compares NULL
    # fields as equal, so a NULL key is a group of its own and the final join
    # stays an equi-join on the window's own partitioning.
    kcols = ["_key"] if keys else []
    staged = df.select("*", *([F.struct(*keys).alias("_key")] if keys else []),
                       *[b.alias(n) for b, n in zip(blocks, bcols)],
                       *[s.expr.alias(f"_v_{s.name}") for s in scans])
    within = Window.partitionBy(*kcols, *bcols).orderBy(*order)
    local_cols = []
    for s in scans:
        frame = within.rowsBetween(Window.unboundedPreceding,
                                   -1 if s.exclusive else Window.currentRow)
        local_cols.append(_AGG[s.kind](F.col(f"_v_{s.name}")).over(frame).alias(f"_l_{s.name}"))
    local = staged.select("*", *local_cols)

    totals = (staged.groupBy(*kcols, *bcols)
              .agg(*[_AGG[s.kind](F.col(f"_v_{s.name}")).alias(f"_t_{s.name}") for s in scans]))
    before = Window.partitionBy(*kcols).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*kcols, *bcols, *[
        (F.sum if s.kind == "count" else _AGG[s.kind])(F.col(f"_t_{s.name}")).over(before)
        .alias(f"_p_{s.name}") for s in scans])

    joined = local.join(prefix, on=[*kcols, *bcols], how="left")
    out = joined.select(*df.columns, *[
        _combine(s.kind, F.col(f"_p_{s.name}"), F.col(f"_l_{s.name}")).alias(s.name)
        for s in scans])
    # A count over no rows is 0, not NULL.
    for s in scans:
        if s.kind == "count":
            out = out.withColumn(s.name, F.coalesce(F.col(s.name), F.lit(0)))
    return out
