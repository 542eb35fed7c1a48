"""Change logs as streams: ordered, de-duplicated changes and the upsert jobs built on them.

``LatestChanges`` keeps the place in the log and the row of each record's last applied
change, in a folder of the stream's checkpoint.  A change at or before that place (a
redelivery, or a change that arrives after a later one) is ignored.  For a newer one it
gives the row before and after, and ``signed_rows`` the retraction of the first and the
addition of the second, so downstream aggregates stay correct under updates and deletes
whatever the batching.

A deleted record keeps its place, so a late redelivery cannot resurrect it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions.time import ntz_to_epoch_seconds, seconds_after_epoch, window_start_seconds
from tidemill.sinks.upsert import KeyedChanges
from tidemill.sources import cdc

PLACE_DDL = "struct<file:string,pos:bigint,row:int,after_snapshot:boolean,msg_offset:bigint>"


def _image_fields(row_ddl: str) -> list[tuple[str, str]]:
    inner = StructType.fromDDL(row_ddl.removeprefix("struct<").removesuffix(">")
                               .replace(":", " "))
    return [(f.name, f.dataType.simpleString()) for f in inner.fields]


def placed_changes(envelopes: DataFrame, key: str = "id") -> DataFrame:
    """Each envelope's record ``key``, ``place`` in the log and ``row`` after it (NULL: deleted)."""
    place = F.struct("source.file", "source.pos", "source.row", F.col("op") != "r", "msg_offset")
    return envelopes.select(cdc.row_key(key).alias("key"), place.cast(PLACE_DDL).alias("place"),
                            F.when(F.col("op") != "d", F.col("after")).alias("row"))


@dataclass(frozen=True)
class LatestChanges:
    """The last applied change of every record, kept under ``root`` from batch to batch."""
    spark: SparkSession
    root: str
    row_ddl: str

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Keep a batch's ``placed_changes``, and return ``key, old, new`` for each changed record.

        ``old`` and ``new`` are its rows before and after the batch, NULL where it did not
        exist.  A replayed batch gives the same again.
        """
        # changes without a key form one record of their own
        keys = {"id": F.coalesce("key", F.lit(0).cast("bigint")), "keyless": F.col("key").isNull()}
        stored = f"id bigint, keyless boolean, place {PLACE_DDL}, new {self.row_ddl}"
        newest = (changes.groupBy(*[column.alias(name) for name, column in keys.items()])
                  .agg(F.max_by(F.struct("place", "row"), "place").alias("_last"))
                  .select(*keys, "_last.place", F.col("_last.row").alias("new")))
        known = KeyedChanges(self.spark, self.root, stored, list(keys)).read(before=batch_id).select(
            *keys, F.col("place").alias("reached"), F.col("new").alias("old"))
        newer = newest.join(known, list(keys), "left").where("reached IS NULL OR place > reached")
        table = KeyedChanges(self.spark, self.root, f"{stored}, old {self.row_ddl}", list(keys))
        table.write(newer.withColumn("_delete", F.lit(False)), batch_id)
        return table.written(batch_id).where("old IS NOT NULL OR new IS NOT NULL").select(
            F.when(~F.col("keyless"), F.col("id")).alias("key"), "old", "new")


def signed_rows(changes: DataFrame) -> DataFrame:
    """``weight, <fields...>``: -1 with the old row of each changed record, +1 with the new one."""
    sides = F.array(F.struct(F.lit(-1).alias("weight"), F.col("old").alias("row")),
                    F.struct(F.lit(1).alias("weight"), F.col("new").alias("row")))
    return (changes.select(F.explode(sides).alias("side")).where("side.row IS NOT NULL")
            .select("side.weight", "side.row.*"))


def current_rows(changes: DataFrame, row_ddl: str, key: str = "id") -> DataFrame:
    """The row of each changed record as a target takes it, with ``_delete`` true if it has gone."""
    return changes.select(*[(F.coalesce(f"new.{n}", "key") if n == key else F.col(f"new.{n}")).alias(n)
                            for n, _ in _image_fields(row_ddl)], F.col("new").isNull().alias("_delete"))


# Summary table of the daily yield job.  The non-NULL count is kept so the sum
# can become NULL again when the last non-NULL value leaves a group.
YIELD_SUM_DDL = ("product_id string, records_date date, sum_num bigint, sum_count int, "
                 "update_time timestamp_ntz, nonnull_count bigint")


def _daily_deltas(changes: DataFrame, date_shift_days: int = 0) -> DataFrame:
    usable = changes.filter(F.col("product_id").isNotNull() & F.col("production_date").isNotNull())
    day = F.date_add(F.to_date("production_date"), date_shift_days)
    return (usable.groupBy(F.col("product_id").cast("string").alias("product_id"),
                           day.alias("records_date"))
            .agg(F.sum(F.col("weight") * F.col("num").cast("bigint")).alias("d_sum"),
                 F.sum(F.when(F.col("num").isNotNull(), F.col("weight")).otherwise(0))
                 .alias("d_nonnull"),
                 F.sum("weight").alias("d_rows")))


def merge_daily_deltas(current: DataFrame, deltas: DataFrame) -> DataFrame:
    """New summary snapshot: add signed deltas per group and drop groups that empty."""
    keys = ["product_id", "records_date"]
    joined = current.join(deltas, keys, "full_outer")
    touched = F.col("d_rows").isNotNull()
    rows = F.coalesce(F.col("sum_count").cast("bigint"), F.lit(0)) + F.coalesce("d_rows", F.lit(0))
    nonnull = F.coalesce("nonnull_count", F.lit(0)) + F.coalesce("d_nonnull", F.lit(0))
    total = F.coalesce("sum_num", F.lit(0)) + F.coalesce("d_sum", F.lit(0))
    return (joined.select(
        *keys, F.when(nonnull > 0, total).alias("sum_num"), rows.cast("int").alias("sum_count"),
        F.when(touched, F.localtimestamp()).otherwise(F.col("update_time")).alias("update_time"),
        nonnull.alias("nonnull_count"), rows.alias("_rows"))
        .filter(F.col("_rows") > 0).drop("_rows"))


def start_daily_yield(spark: SparkSession, source_dir: str, target_root: str,
                      checkpoint_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      db: str = "plant_ops", table: str = "yield_records",
                      label: str = "start"):
    """Start the streaming daily-yield job; returns the ``StreamingQuery``.

    Envelopes are read with a declared schema, filtered to one captured table and
    compared with each record's last applied change, and each micro-batch's signed
    deltas are merged into the ``yield_sum`` upsert table at ``target_root``.
    ``label="end"`` dates each one-day window by its end (the next day), which is
    the ``daily_statistics`` table (see ``read_daily_statistics``).
    """
    shift = {"start": 0, "end": 1}[label]
    envelopes = cdc.of_table(
        cdc.read_envelope_stream(spark, source_dir, cdc.YIELD_RECORD_DDL, max_files_per_trigger),
        db, table)
    records = LatestChanges(spark, f"{checkpoint_dir}/records", cdc.YIELD_RECORD_DDL)
    target = KeyedChanges(spark, target_root, YIELD_SUM_DDL, ["product_id", "records_date"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = _daily_deltas(signed_rows(records.apply(batch, batch_id)), shift).persist()
        try:
            target.merge(batch_id, deltas, lambda current: merge_daily_deltas(current, deltas))
        finally:
            deltas.unpersist()

    writer = (placed_changes(envelopes).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="60 seconds")
    return writer.start()


def read_daily_yield(spark: SparkSession, target_root: str) -> DataFrame:
    """The ``yield_sum`` table as the job has written it so far."""
    table = KeyedChanges(spark, target_root, YIELD_SUM_DDL, ["product_id", "records_date"])
    return table.read().drop("nonnull_count")


def read_daily_statistics(spark: SparkSession, target_root: str) -> DataFrame:
    """The ``daily_statistics`` table written by ``start_daily_yield(label="end")``."""
    return read_daily_yield(spark, target_root).select(
        "product_id", F.col("records_date").alias("statistics_date"),
        F.col("sum_num").alias("total_quantity"), F.col("sum_count").alias("inventory_count"))


# Totals of the records made in one step of a day.
STEP_DDL = ("product_id int, step_start timestamp_ntz, sum_num bigint, nonnull_count bigint, "
            "record_count bigint")


def start_step_totals(spark: SparkSession, source_dir: str, target_root: str, checkpoint_dir: str,
                      step_seconds: int = 5, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Keep totals per product and ``step_seconds`` of production time from the record log.

    A batch rewrites only the steps it touches, and a step whose records have all gone is
    removed.  ``read_day_to_date`` adds the steps of each day up.
    """
    envelopes = cdc.of_table(
        cdc.read_envelope_stream(spark, source_dir, cdc.YIELD_RECORD_DDL, max_files_per_trigger),
        "plant_ops", "yield_records")
    records = LatestChanges(spark, f"{checkpoint_dir}/records", cdc.YIELD_RECORD_DDL)
    keys = ["product_id", "step_start"]
    target = KeyedChanges(spark, target_root, STEP_DDL, keys)
    start = seconds_after_epoch(window_start_seconds(ntz_to_epoch_seconds("production_date"), step_seconds))

    def add_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*[F.sum(name).alias(name)
                                          for name in ("sum_num", "nonnull_count", "record_count")])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = add_up(signed_rows(records.apply(batch, batch_id)).dropna(subset=["product_id", "production_date"]).select(
            "product_id", start.alias("step_start"),
            (F.col("weight") * F.coalesce("num", F.lit(0)).cast("bigint")).alias("sum_num"),
            F.when(F.col("num").isNull(), 0).otherwise(F.col("weight")).alias("nonnull_count"),
            F.col("weight").alias("record_count"))).persist()
        try:
            target.merge(batch_id, deltas, lambda current: add_up(current.unionByName(deltas))
                         .filter("record_count > 0"))
        finally:
            deltas.unpersist()

    writer = placed_changes(envelopes).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()


def read_day_to_date(spark: SparkSession, target_root: str, step_seconds: int = 5) -> DataFrame:
    """Totals per product from midnight to the end of each step that holds a record."""
    steps = KeyedChanges(spark, target_root, STEP_DDL, ["product_id", "step_start"]).read()
    so_far = Window.partitionBy("product_id", "window_start").orderBy("step_start")
    total = lambda name: F.sum(name).over(so_far)
    return steps.withColumn("window_start", F.date_trunc("day", "step_start").cast("timestamp_ntz")).select(
        "product_id", "window_start",
        (F.col("step_start") + F.make_dt_interval(secs=F.lit(step_seconds))).alias("window_end"),
        F.when(total("nonnull_count") > 0, total("sum_num")).alias("sum_num"),
        total("record_count").alias("record_count"))


def start_mirror(spark: SparkSession, source_dir: str, row_ddl: str, target_root: str,
                 checkpoint_dir: str, db: str, table: str, key: str = "id",
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 apply=None):
    """Mirror a captured table into an upsert table keyed by ``key`` (deletes remove rows).

    ``apply(changes, batch_id)`` receives one row per changed key with a ``_delete``
    flag; the default writes it to ``KeyedChanges`` at ``target_root``.  Pass
    ``sinks.upsert.merge_into`` (Delta/Iceberg ``MERGE``) or a ``sinks.jdbc.upsert_jdbc``
    wrapper for other targets.
    """
    fields = _image_fields(row_ddl)
    envelopes = cdc.of_table(
        cdc.read_envelope_stream(spark, source_dir, row_ddl, max_files_per_trigger), db, table)
    records = LatestChanges(spark, f"{checkpoint_dir}/records", row_ddl)
    schema = ", ".join(f"{n} {t}" for n, t in fields)
    target = KeyedChanges(spark, target_root, schema, [key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last = current_rows(records.apply(batch, batch_id), row_ddl, key)
        if apply is None:
            target.write(last, batch_id)
        else:
            apply(last, batch_id)

    writer = (placed_changes(envelopes, key).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()
