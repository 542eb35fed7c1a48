"""Session and count windows of each sensor, kept open across batches and restarts.

Sessions take readings of any age: a late one can extend a session, or join two.  They are
therefore kept by hour, so that a reading touches one hour of one sensor, and a busy sensor
is spread over many tasks.  What a session is in each hour is put together when the table
is read.

Count windows follow the order of arrival.  Each reading gets its position among its
sensor's readings, and the last few of each sensor are kept for the windows that the next
batch completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.running import running_row_number
from tidemill.operators.scan import Scan, prefix_scan
from tidemill.session import path_exists
from tidemill.sinks.upsert import KeyedChanges
from tidemill.sources.lines import parse_readings
from tidemill.streaming.windows import line_stream

WINDOW = "last_seq bigint, first_ts bigint, last_ts bigint, sum_vc bigint, n bigint"
FIELDS = [field.split()[0] for field in WINDOW.split(", ")]
COUNTED = f"id string, kind string, {WINDOW}"
HOUR = 3600


def merged(windows: DataFrame, keys: list[str]) -> DataFrame:
    """One window (as in ``WINDOW``) for all those of the same ``keys``."""
    return windows.groupBy(*keys).agg(
        F.max("last_seq").alias("last_seq"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("sum_vc").alias("sum_vc"), F.sum("n").alias("n"))


def opens_session(before: str, gap: int):
    """1 where a window starts more than ``gap`` after all before it, else 0."""
    # a difference that no number holds is a gap, too
    return F.coalesce(F.try_subtract("first_ts", before) > gap, F.lit(True)).cast("int")


def merged_sessions(windows: DataFrame, gap: int) -> DataFrame:
    """The sessions that windows of one hour of a sensor (``id``, ``hour``) form."""
    by_time = Window.partitionBy("id", "hour").orderBy("first_ts")
    before = F.max("last_ts").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    numbered = windows.withColumn("before", before).withColumn("opens", opens_session("before", gap)).withColumn(
        "session", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return merged(numbered, ["id", "hour", "session"]).drop("session")


class SensorWindows:
    """The windows at ``root``, with the readings that count windows still need."""

    def __init__(self, spark: SparkSession, root: str, gap: int, size: int, slide: int) -> None:
        self.spark, self.root, self.gap, self.size, self.slide = spark, root, gap, size, slide
        self.sessions = KeyedChanges(spark, f"{root}/sessions", f"id string, hour bigint, sessions array<struct<{WINDOW}>>",
                                     ["id", "hour"])
        # one row for each of a sensor's last ``size`` readings
        self.recent = KeyedChanges(spark, f"{root}/recent", "id string, place bigint, position bigint, seq bigint, ts bigint, "
                                   "vc bigint", ["id", "place"])

    def open_sessions(self, before: int | None = None) -> DataFrame:
        return self.sessions.read(before).select("id", "hour", F.inline("sessions"))

    def _add_sessions(self, readings: DataFrame, batch_id: int) -> None:
        # by second first, so that an hour has a bounded number of rows, however busy the sensor
        new = readings.groupBy("id", "ts").agg(F.max("seq").alias("last_seq"), F.sum("vc").alias("sum_vc"),
                                               F.count(F.lit(1)).alias("n"))
        new = new.select("id", F.expr(f"ts div {HOUR}").alias("hour"), "last_seq", F.col("ts").alias("first_ts"),
                         F.col("ts").alias("last_ts"), "sum_vc", "n")
        old = self.open_sessions(batch_id).join(new.select("id", "hour").distinct(), ["id", "hour"], "left_semi")
        hours = merged_sessions(old.unionByName(new), self.gap).groupBy("id", "hour").agg(
            F.collect_list(F.struct(*FIELDS)).alias("sessions"))
        self.sessions.write(hours.withColumn("_delete", F.lit(False)), batch_id)

    def _add_counted(self, readings: DataFrame, batch_id: int) -> None:
        recent = self.recent.read(batch_id).drop("place")
        counted = recent.groupBy("id").agg(F.max("position").alias("counted"))
        new = running_row_number(readings, "id", name="number").join(counted, "id", "left").select(
            "id", (F.coalesce("counted", F.lit(0)) + F.col("number")).alias("position"), "seq", "ts", "vc")
        rows = new.withColumn("new", F.lit(True)).unionByName(recent.withColumn("new", F.lit(False)))
        # each reading counts in the windows that end at it or at one of the next ``size - 1``
        ends = rows.withColumn("end", F.explode(F.sequence("position", F.col("position") + (self.size - 1)))).where(
            (F.col("end") % self.size == 0) | (F.col("end") % self.slide == 0))
        windows = ends.groupBy("id", "end").agg(
            F.max("seq").alias("last_seq"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.sum("vc").alias("sum_vc"), F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("new"), F.col("position"))).alias("newest")).where("newest = end")
        kinds = F.array(F.when(F.col("end") % self.size == 0, "count"), F.when(F.col("end") % self.slide == 0, "sliding_count"))
        (windows.withColumn("kind", F.explode(F.array_compact(kinds))).select("id", "kind", *FIELDS)
         .write.mode("overwrite").parquet(f"{self.root}/counted/batch_id={batch_id}"))
        last = new.groupBy("id", (F.col("position") % self.size).alias("place")).agg(
            F.max(F.struct("position", "seq", "ts", "vc")).alias("last"))
        self.recent.write(last.select("id", "place", "last.*").withColumn("_delete", F.lit(False)), batch_id)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Add a batch of readings; a replayed batch replaces itself."""
        readings = readings.persist()
        try:
            self._add_sessions(readings, batch_id)
            self._add_counted(readings, batch_id)
        finally:
            readings.unpersist()

    def read(self) -> DataFrame:
        after = prefix_scan(self.open_sessions(), ["id"], ["first_ts"],
                            [Scan("before", "max", F.col("last_ts"), exclusive=True)], [F.expr(f"first_ts div {HOUR << 8}")])
        numbered = prefix_scan(after.withColumn("opens", opens_session("before", self.gap)), ["id"], ["first_ts"],
                               [Scan("session", "sum", F.col("opens"))], [F.expr(f"first_ts div {HOUR << 8}")])
        sessions = merged(numbered, ["id", "session"]).select("id", F.lit("session").alias("kind"), *FIELDS)
        if not path_exists(self.spark, f"{self.root}/counted"):
            return sessions
        return sessions.unionByName(self.spark.read.schema(COUNTED).parquet(f"{self.root}/counted").drop("batch_id"))


def start_sensor_windows(spark: SparkSession, source_dir: str, target_root: str, checkpoint_dir: str, gap: int = 5,
                         size: int = 5, slide: int = 2, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Keep sessions that end after ``gap`` seconds without a reading, windows of ``size``
    readings, and at every ``slide``-th reading a window of the last ``size``.

    Lines must arrive in order of ``seq`` from batch to batch.
    """
    readings = parse_readings(line_stream(spark, source_dir, max_files_per_trigger)).valid.select(
        "id", "seq", "ts", F.col("vc").cast("long").alias("vc"))
    target = SensorWindows(spark, target_root, gap, size, slide)
    writer = readings.writeStream.foreachBatch(target.add).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_sensor_windows(spark: SparkSession, target_root: str, gap: int = 5) -> DataFrame:
    """One row per sensor, ``kind`` (session, count, sliding_count) and window, open sessions included."""
    return SensorWindows(spark, target_root, gap, size=5, slide=2).read()
