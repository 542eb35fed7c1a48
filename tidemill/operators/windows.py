"""Time and count windows in batch form.

Times are epoch seconds in and UTC wall times (TIMESTAMP_NTZ) out.  Windows are
``[start, start + size)``, aligned to the epoch plus an optional offset.  All
grouped windows are hash aggregates with map-side partial aggregation; sliding
windows pre-aggregate per slide slice before each slice is fanned out to the
windows that contain it, so raw rows are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.time import epoch_seconds_to_ntz, is_representable, window_start_seconds
from tidemill.operators.scan import DEFAULT_SEQ_SPAN, Scan, prefix_scan, seq_block


def tumbling_start(ts_seconds: Column | str, size: int, offset: int = 0) -> Column:
    return window_start_seconds(ts_seconds, size, offset)


def tumbling(df: DataFrame, keys: list[str], ts_seconds: str, size: int, aggs: list[Column],
             offset: int = 0, with_end: bool = True) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start`` (and ``window_end``)."""
    start = tumbling_start(ts_seconds, size, offset)
    grouped = df.groupBy(*keys, start.alias("_ws")).agg(*aggs)
    ends = [epoch_seconds_to_ntz(F.col("_ws") + size).alias("window_end")] if with_end else []
    return grouped.select(*keys, epoch_seconds_to_ntz("_ws").alias("window_start"), *ends,
                          *[c for c in grouped.columns if c not in (*keys, "_ws")])


def sliding_sum_count(df: DataFrame, keys: list[str], ts_seconds: str, value: str,
                      size: int, slide: int) -> DataFrame:
    """Sum and count per key in windows of ``size`` seconds starting every ``slide``.

    Rows are summed per slide slice first; each slice then joins the
    ``size / slide`` windows that contain it.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per_slice = (df.groupBy(*keys, tumbling_start(ts_seconds, slide).alias("_s"))
                 .agg(F.sum(F.col(value).cast("bigint")).alias("_sum"),
                      F.count(F.lit(1)).alias("_n")))
    fanned = per_slice.select(
        *keys, "_sum", "_n",
        # a slice without a representable time stays, in a window without bounds
        F.explode(F.coalesce(F.sequence(F.col("_s") - (size - slide), F.col("_s"), F.lit(slide).cast("bigint")),
                             F.array(F.lit(None).cast("bigint")))).alias("_ws"))
    out = fanned.groupBy(*keys, "_ws").agg(F.sum("_sum").alias("sum_vc"), F.sum("_n").alias("n"))
    return out.select(*keys, epoch_seconds_to_ntz("_ws").alias("window_start"),
                      epoch_seconds_to_ntz(F.col("_ws") + size).alias("window_end"),
                      "sum_vc", "n")


def sessions(df: DataFrame, key: str, ts_seconds: str, value: str, gap: int,
             span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Sessions per key: a run in which each time is at most ``gap`` after the previous.

    Rows of one key and second are summed first, so that a block of ``span`` seconds
    holds at most as many rows, however busy the key.  Gaps and islands follow on
    event time: the previous time comes from a block-split running max (times are
    ordered, so the max before a row is its predecessor's time); a time more than
    ``gap`` after it opens a session, and a running count of openings numbers the
    sessions.  A session ends ``gap`` after its last row.  Times that no timestamp
    can hold share one session without bounds per key.
    """
    order = [ts_seconds]
    df = (df.withColumn(ts_seconds, F.when(is_representable(ts_seconds), F.col(ts_seconds)))
          .groupBy(key, ts_seconds).agg(F.sum(F.col(value).cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    blocks = [F.floor(F.col(ts_seconds) / F.lit(span))]
    with_prev = prefix_scan(df, [key], order,
                            [Scan("_prev_ts", "max", F.col(ts_seconds), exclusive=True)], blocks)
    opens = with_prev.withColumn(
        "_open", (F.col("_prev_ts").isNull() | F.col(ts_seconds).isNull()
                  | (F.col(ts_seconds) - F.col("_prev_ts") > gap)).cast("int"))
    opens = opens.drop("_prev_ts")
    numbered = prefix_scan(opens, [key], order, [Scan("_session", "sum", F.col("_open"))], blocks)
    grouped = (numbered.groupBy(key, "_session")
               .agg(F.min(ts_seconds).alias("_start"), F.max(ts_seconds).alias("_end"),
                    F.sum("_sum").alias("sum_vc"), F.sum("_n").alias("n")))
    return grouped.select(key, epoch_seconds_to_ntz("_start").alias("session_start"),
                          epoch_seconds_to_ntz(F.col("_end") + gap).alias("session_end"),
                          "sum_vc", "n")


def count_windows(df: DataFrame, key: str, value: str, size: int, seq: str = "seq",
                  span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Consecutive groups of ``size`` rows per key in arrival order; only full groups."""
    numbered = prefix_scan(df, [key], [seq], [Scan("_i", "count", F.lit(1), exclusive=True)],
                           [seq_block(seq, span)])
    grouped = (numbered.groupBy(key, F.floor(F.col("_i") / size).alias("window_index"))
               .agg(F.count(F.lit(1)).alias("_n"), F.min(seq).alias("first_seq"),
                    F.max(seq).alias("last_seq"),
                    F.sum(F.col(value).cast("bigint")).alias("sum_vc")))
    return grouped.filter(F.col("_n") == size).drop("_n")


def sliding_count_windows(df: DataFrame, key: str, value: str, size: int, slide: int,
                          seq: str = "seq", span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Every ``slide``-th row per key, the sum over its last up to ``size`` rows.

    The sum is a difference of two running sums: the one at this row and the one
    ``size`` rows earlier, found by an equi-join on (key, row number), which
    spreads a hot key over the join's partitions.
    """
    scanned = prefix_scan(df, [key], [seq],
                          [Scan("_k", "count", F.lit(1)),
                           Scan("_run", "sum", F.col(value).cast("bigint"))],
                          [seq_block(seq, span)])
    emit = scanned.filter(F.col("_k") % slide == 0)
    earlier = scanned.select(F.col(key).alias("_key2"), (F.col("_k") + size).alias("_k2"),
                             F.col("_run").alias("_run_before"))
    joined = emit.join(earlier, (emit[key] == earlier["_key2"]) & (emit["_k"] == earlier["_k2"]),
                       "left")
    return joined.select(key, seq,
                         (F.col("_run") - F.coalesce(F.col("_run_before"), F.lit(0))).alias("sum_vc"),
                         F.least(F.col("_k"), F.lit(size)).cast("int").alias("n"))


def watermark_before(df: DataFrame, ts_seconds: Column, delay: int, seq: str = "seq",
                     name: str = "watermark_s", span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """The watermark each row meets on arrival: max time of all earlier rows minus ``delay``.

    A global (unkeyed) running max, computed per arrival block and stitched with
    the block prefix, so no single task sees the whole input.
    """
    scanned = prefix_scan(df.withColumn("_ts", ts_seconds), [], [seq],
                          [Scan("_maxbefore", "max", F.col("_ts"), exclusive=True)],
                          [seq_block(seq, span)])
    return scanned.withColumn(name, F.try_subtract("_maxbefore", F.lit(delay))).drop("_maxbefore", "_ts")
