"""Strict parsing of raw text fields into typed columns.

Fields are taken exactly as written: no trimming, so ``" 5"`` is not a number.
Spark's own casts trim spaces, so every cast is guarded by a pattern first and
then done with ``try_cast``, which turns overflow into NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Exactly yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_integer(c: Column | str, type_name: str = "int") -> Column:
    """Decimal integer text -> ``type_name``; NULL when not an integer or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def strict_int(c: Column | str) -> Column:
    return strict_integer(c, "int")


def strict_long(c: Column | str) -> Column:
    return strict_integer(c, "bigint")


def strict_timestamp_ntz(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real wall time -> TIMESTAMP_NTZ, else NULL.

    Built from the parsed parts, so the result does not depend on the session zone;
    impossible dates (30 February, hour 24, second 60) give NULL.
    """
    c = _col(c)
    secs = c.substr(18, 2).cast("int")
    made = F.try_make_timestamp_ntz(
        c.substr(1, 4).cast("int"), c.substr(6, 2).cast("int"), c.substr(9, 2).cast("int"),
        c.substr(12, 2).cast("int"), c.substr(15, 2).cast("int"), secs.cast("decimal(8,6)"))
    return F.when(c.rlike(TIMESTAMP_TEXT) & (secs < 60), made)


def split_exact(c: Column | str, sep: str) -> Column:
    """Split at every separator, keeping empty leading, inner and trailing fields."""
    return F.split(_col(c), sep, -1)
