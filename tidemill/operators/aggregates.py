"""Grouped aggregates: daily totals, day-to-date cumulation and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.time import ntz_to_epoch_seconds, seconds_after_epoch

SECONDS_PER_DAY = 86400


def nullable_sum(value: Column | str) -> Column:
    """64-bit sum that is NULL when every value is NULL (so no 32-bit wrap-around)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("bigint"))


def daily_totals(df: DataFrame, keys: list[str], value: str, ts: str,
                 date_name: str = "records_date", sum_name: str = "sum_value",
                 count_name: str = "row_count", date_shift_days: int = 0) -> DataFrame:
    """``SUM(value)`` and ``COUNT(*)`` per key and calendar date of ``ts``.

    ``date_shift_days=1`` labels each one-day window by its end date instead of
    its start.  A hash aggregate with map-side partial aggregation, so a hot key
    is combined before the shuffle.
    """
    day = F.to_date(F.col(ts))
    if date_shift_days:
        day = F.date_add(day, date_shift_days)
    return (df.groupBy(*keys, day.alias(date_name))
            .agg(nullable_sum(value).alias(sum_name), F.count(F.lit(1)).alias(count_name)))


def cumulate_day_windows(df: DataFrame, key: str, value: str, ts: str,
                         step_seconds: int = 5, size_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Day-to-date totals in windows that share the day's start and grow by a step.

    For each key and day with records, the window ``[D, D + k*step)`` for every k
    up to ``size/step`` has a row once it holds a record.  Raw rows are never
    exploded: records are first summed per step slice, the slices get a running
    total within their day (a window bounded by ``size/step`` rows), and each
    non-empty slice then emits the windows up to the next non-empty slice.

    Returns ``key, window_start, window_end, sum_value, row_count``.
    """
    steps = size_seconds // step_seconds
    secs = ntz_to_epoch_seconds(ts)
    day_start = secs - F.pmod(secs, F.lit(size_seconds))
    slices = (df
              .select(F.col(key), day_start.alias("day_s"),
                      F.floor(F.pmod(secs, F.lit(size_seconds)) / step_seconds).cast("int")
                      .alias("slice"),
                      F.col(value).cast("bigint").alias("v"))
              .groupBy(key, "day_s", "slice")
              .agg(F.sum("v").alias("s_sum"), F.count("v").alias("s_nonnull"),
                   F.count(F.lit(1)).alias("s_rows")))
    day = Window.partitionBy(key, "day_s").orderBy("slice")
    running = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (slices
              .select(key, "day_s", "slice",
                      F.sum("s_sum").over(running).alias("c_sum"),
                      F.sum("s_nonnull").over(running).alias("c_nonnull"),
                      F.sum("s_rows").over(running).alias("c_rows"),
                      F.lead("slice", 1, steps).over(day).alias("next_slice")))
    # Each non-empty slice emits the window ends from its own slice up to the next
    # non-empty one, as a timestamp sequence.
    first_end = seconds_after_epoch(F.col("day_s") + (F.col("slice") + 1) * step_seconds)
    last_end = seconds_after_epoch(F.col("day_s") + F.col("next_slice") * step_seconds)
    # Per-slice values are computed before the explode; expressions next to a
    # generator would be evaluated once per generated row.
    per_slice = filled.select(
        key, seconds_after_epoch("day_s").alias("window_start"),
        F.when(F.col("c_nonnull") > 0, F.col("c_sum")).alias("sum_value"),
        F.col("c_rows").alias("row_count"),
        F.sequence(first_end, last_end, F.expr(f"INTERVAL {step_seconds} SECONDS")).alias("_ends"))
    return per_slice.select(key, "window_start", F.explode("_ends").alias("window_end"),
                            "sum_value", "row_count")
