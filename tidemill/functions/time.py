"""Time expressions that work on UTC wall times without consulting the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Seconds between the epoch and the last instant that 64-bit microseconds hold,
# less a day, so that ends of short windows fit as well.
MAX_EPOCH_SECONDS = (1 << 63) // 1_000_000 - 86_400


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def seconds_after_epoch(c: Column | str) -> Column:
    """Epoch seconds -> TIMESTAMP_NTZ by interval arithmetic (no zone, no range check)."""
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(c))


def epoch_seconds_to_ntz(c: Column | str) -> Column:
    """Epoch seconds -> UTC wall time as TIMESTAMP_NTZ (NULL outside the timestamp range)."""
    c = _col(c)
    return F.when(is_representable(c), F.timestamp_add("SECOND", c, F.expr(EPOCH_NTZ)))


def is_representable(epoch_seconds: Column | str) -> Column:
    """Whether a timestamp can hold this time."""
    return _col(epoch_seconds).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_millis_to_ntz(c: Column | str) -> Column:
    c = _col(c)
    return F.timestamp_add("MILLISECOND", c, F.expr(EPOCH_NTZ))


def ntz_to_epoch_seconds(c: Column | str) -> Column:
    """TIMESTAMP_NTZ read as UTC -> whole epoch seconds (floor)."""
    return F.floor(ntz_to_epoch_micros(c) / F.lit(1_000_000)).cast("bigint")


def ntz_to_epoch_micros(c: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def window_start_seconds(epoch_seconds: Column | str, size_seconds: int,
                         offset_seconds: int = 0) -> Column:
    """Start (epoch seconds) of the epoch-aligned tumbling window holding a time.

    NULL for a time that no timestamp can hold: such times share one window without bounds.
    """
    c = _col(epoch_seconds)
    return F.when(is_representable(c), c - F.pmod(c - F.lit(offset_seconds), F.lit(size_seconds)))
