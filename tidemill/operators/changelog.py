"""Replaying change logs: current images, net changes and row histories.

A table's current state is, per primary key, the after image of its last change
by log position, unless that change is a delete.  In batch this is one hash
aggregate keyed by the primary key (``max_by`` with map-side partial
aggregation), so no key's history is ever gathered in one place.  Redelivered
envelopes are identical copies and cannot change which change is last, so the
replay needs no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.sources.cdc import row_key


def _order_key() -> Column:
    # Log position, then snapshot reads before log rows, then the topic offset
    # as a final tie-break so the result never depends on input order.
    return F.struct(F.col("source.file"), F.col("source.pos"), F.col("source.row"),
                    (F.col("op") != "r").alias("after_snapshot"), F.col("msg_offset"))


def last_changes(envelopes: DataFrame, key: str = "id") -> DataFrame:
    """Per primary key, its last envelope's ``op`` and ``after`` image.

    Only the op and the image travel through the aggregate; the position is the
    ordering key, so the scan reads just the source fields it needs.
    """
    return (envelopes
            .groupBy(row_key(key).alias(key))
            .agg(F.max_by(F.struct("op", "after"), _order_key()).alias("last"))
            .select(key, F.col("last.op").alias("op"), F.col("last.after").alias("after")))


def current_images(envelopes: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """Current rows of a changing table: the after image of each key's last change.

    Keys whose last change is a delete are absent.  Field values are kept as
    stored, NULLs included.
    """
    return (last_changes(envelopes, key)
            .filter(F.col("op") != "d")
            .filter(F.col("after").isNotNull())
            .select(*[F.col(f"after.{f}").alias(f) for f in fields]))


def applied(envelopes: DataFrame) -> DataFrame:
    """Envelopes that set or delete a row: those without any row image change nothing."""
    return envelopes.filter(F.col("after").isNotNull() | F.col("before").isNotNull())


def net_changes(envelopes: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """One insert, update or delete per key that turns the snapshot's rows into the current ones.

    A key whose row is the same in both, or missing from both, has no change.  Fields of a
    deleted row are NULL.
    """
    position = _order_key()
    image = F.struct("after")
    ends = (applied(envelopes).groupBy(row_key(key).alias(key))
            .agg(F.max_by(image, position).alias("now"),
                 F.max_by(image, F.when(F.col("op") == "r", position)).alias("then"))
            .select(key, F.col("now.after").alias("now"), F.col("then.after").alias("then")))
    values = [name for name in fields if name != key]
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"now.{name}").eqNullSafe(F.col(f"then.{name}"))
    action = (F.when(F.col("now").isNull() & F.col("then").isNull(), None)
              .when(F.col("then").isNull(), "insert").when(F.col("now").isNull(), "delete")
              .when(~same, "update"))
    return (ends.select(key, action.alias("action"), *[F.col(f"now.{name}").alias(name) for name in values])
            .filter(F.col("action").isNotNull()))


def versions(envelopes: DataFrame, time: Column, key: str = "id") -> DataFrame:
    """The row images of each key with the times ``[from_time, to_time)`` they were current.

    At a given time the change with the highest log position so far decides, so a change
    never comes into force when a later one in the log carries the same or an earlier time.
    ``to_time`` is NULL for the image current after the whole log.  Deleted spans have no row.
    Only the last change per key and time is sorted.
    """
    steps = (applied(envelopes).groupBy(row_key(key).alias(key), time.alias("from_time"))
             .agg(F.max(_order_key()).alias("position"), F.max_by(F.struct("after"), _order_key()).alias("image")))
    later = Window.partitionBy(key).orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, -1)
    return (steps.select(key, "from_time", F.min("from_time").over(later).alias("to_time"),
                         F.col("image.after").alias("after"))
            .filter("(to_time IS NULL OR from_time < to_time) AND after IS NOT NULL"))
