"""Totals per product and window that are published once, corrected later, and closed for good.

A window's total is published when the time of the records has passed its end.  Each record that
comes after that, but within ``grace_seconds``, publishes a correction; what comes later still
goes to an output of its own.  What is on time depends on the records before a record, not on
how the stream is cut into batches.

Next to the two outputs, each batch writes the windows that can still take records.  The next
batch starts from them, so what is kept does not grow with the age of the stream, and a batch
that is repeated after a failure finds the same windows and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.time import epoch_seconds_to_ntz, ntz_to_epoch_seconds
from tidemill.operators.scan import Scan, prefix_scan, seq_block
from tidemill.operators.windows import tumbling_start, watermark_before
from tidemill.session import path_exists
from tidemill.sources.lines import parse_production
from tidemill.streaming.windows import line_stream

PUBLISHED = "seq bigint, kind string, name string, window_start timestamp_ntz, quantity bigint, records bigint"
# ``seq``, ``quantity`` and ``records`` are of records on time; ``late_`` ones came after the total
WINDOWS = ("name string, start bigint, seq bigint, quantity bigint, records bigint, "
           "late_quantity bigint, late_records bigint")
SUMS = ["quantity", "records", "late_quantity", "late_records"]


class CorrectedTotals:
    """The outputs ``published`` and ``rejected`` under ``root``, and the open windows behind them."""

    def __init__(self, spark: SparkSession, root: str, size_seconds: int, delay_seconds: int, grace_seconds: int) -> None:
        self.spark, self.root = spark, root
        self.size, self.delay, self.grace = size_seconds, delay_seconds, grace_seconds

    def _of_batch(self, name: str, schema: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}/batch_id={batch_id}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def _latest(self, batch_id: int) -> int | None:
        """The latest time of any record up to a batch."""
        row = self._of_batch("latest", "latest bigint", batch_id).first()
        return None if row is None else row.latest

    def _rows(self, rows: DataFrame, kind: str, quantity: Column, records: Column) -> DataFrame:
        return rows.select("seq", F.lit(kind).alias("kind"), "name", epoch_seconds_to_ntz("start").alias("window_start"),
                           quantity.alias("quantity"), records.cast("bigint").alias("records"))

    def _totals(self, windows: DataFrame) -> DataFrame:
        return self._rows(windows.where("records > 0"), "total", F.col("quantity"), F.col("records"))

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Take a batch of ``seq, name, quantity, date``."""
        before = self._latest(batch_id - 1)
        windows = self._of_batch("windows", WINDOWS, batch_id - 1)
        time = ntz_to_epoch_seconds("date")
        end = F.col("start") + self.size
        known = F.lit(before).cast("bigint") - self.delay
        placed = watermark_before(
            records.select("seq", "name", F.col("quantity").cast("bigint").alias("quantity"), time.alias("time"),
                           tumbling_start(time, self.size).alias("start")), F.col("time"), self.delay)
        reached = F.greatest("watermark_s", known)  # NULL only before the first record
        placed = placed.withColumn("state", F.when(reached.isNull() | (end > reached), "on time")
                                   .when(end + self.grace > reached, "late").otherwise("rejected")).persist()
        try:
            newest = placed.agg(F.greatest(F.max("time"), F.lit(before).cast("bigint")).alias("latest"))
            self._write(newest.where("latest IS NOT NULL"), "latest", batch_id)
            self._write(self._rows(placed.where("state = 'rejected'"), "rejected", F.col("quantity"), F.lit(1)),
                        "rejected", batch_id)

            late = F.col("state") == "late"
            taken = placed.where("state <> 'rejected'").select(
                "name", "start", F.when(~late, F.col("seq")).alias("seq"),
                *[F.when(which, value).otherwise(0).cast("bigint").alias(name) for name, which, value in (
                    ("quantity", ~late, F.col("quantity")), ("records", ~late, F.lit(1)),
                    ("late_quantity", late, F.col("quantity")), ("late_records", late, F.lit(1)))])
            after = windows.unionByName(taken).groupBy("name", "start").agg(
                F.max("seq").alias("seq"), *[F.sum(name).alias(name) for name in SUMS])

            latest = self._latest(batch_id)
            passed = None if latest is None else latest - self.delay
            closes = (end <= F.lit(passed)) & (F.lit(True) if before is None else end > before - self.delay)
            self._write(self._totals(after.where(closes)).unionByName(self._corrections(placed, windows)),
                        "published", batch_id)
            self._write(after.where(end + self.grace > F.lit(passed)), "windows", batch_id)
        finally:
            placed.unpersist()

    def _corrections(self, placed: DataFrame, windows: DataFrame) -> DataFrame:
        """One row per late record: its window's records so far, those of earlier batches included."""
        corrected = placed.where("state = 'late'").select("name", "start").distinct()
        here = placed.where("state <> 'rejected'").join(corrected, ["name", "start"], "left_semi")
        so_far = prefix_scan(here.select("seq", "name", "start", "quantity", "state"), ["name", "start"], ["seq"],
                             [Scan("sum", "sum", F.col("quantity")), Scan("n", "count", F.lit(1))], [seq_block()])
        earlier = windows.select("name", "start", (F.col("quantity") + F.col("late_quantity")).alias("sum_before"),
                                 (F.col("records") + F.col("late_records")).alias("n_before"))
        both = so_far.where("state = 'late'").join(earlier, ["name", "start"], "left")
        return self._rows(both, "correction", F.col("sum") + F.coalesce("sum_before", F.lit(0)),
                          F.col("n") + F.coalesce("n_before", F.lit(0)))

    def _all(self, name: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], PUBLISHED)
        return self.spark.read.schema(f"{PUBLISHED}, batch_id bigint").parquet(f"{self.root}/{name}").drop("batch_id")

    def read(self, last_batch: int) -> DataFrame:
        """Everything published and rejected, and the totals of the windows still open after a batch."""
        latest = self._latest(last_batch)
        still_open = F.col("start") + self.size > F.lit(None if latest is None else latest - self.delay)
        return self._all("published").unionByName(self._all("rejected")).unionByName(
            self._totals(self._of_batch("windows", WINDOWS, last_batch).where(still_open)))


def start_corrected_totals(spark: SparkSession, source_dir: str, target_root: str, checkpoint_dir: str,
                           size_seconds: int = 3600, delay_seconds: int = 5, grace_seconds: int = 600,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Publish production per name and window from a stream of lines.

    ``target_root/published`` gets a ``total`` once per window and a ``correction`` per late
    record; ``target_root/rejected`` gets the records after that.  Both have a folder per batch.
    Lines must arrive in order of ``seq`` from batch to batch.
    """
    records = parse_production(line_stream(spark, source_dir, max_files_per_trigger)).valid
    target = CorrectedTotals(spark, target_root, size_seconds, delay_seconds, grace_seconds)
    writer = (records.select("seq", "name", "quantity", "date").writeStream.foreachBatch(target.add)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_corrected_totals(spark: SparkSession, target_root: str, size_seconds: int = 3600, delay_seconds: int = 5,
                          grace_seconds: int = 600) -> DataFrame:
    """Both outputs as one table, with the windows still open as if they closed now."""
    target = CorrectedTotals(spark, target_root, size_seconds, delay_seconds, grace_seconds)
    last = -1
    if path_exists(spark, f"{target_root}/latest"):
        last = spark.read.schema("latest bigint, batch_id bigint").parquet(f"{target_root}/latest").agg(
            F.max("batch_id")).first()[0]
    return target.read(-1 if last is None else last)
