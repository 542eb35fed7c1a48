"""Silences of sensors, reported while they last and corrected when a late reading arrives.

A silence is longer than a day, so none begins and ends between the readings of one day.  All
that is kept is each sensor's first and last reading per day: readings can be added in any
order, and the days side by side show every silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sinks.upsert import KeyedChanges
from tidemill.sources.lines import parse_readings
from tidemill.streaming.windows import line_stream

DAY = 86_400
DAYS = "id string, day bigint, first_ts bigint, last_ts bigint, last_seq bigint, last_vc int"


def _table(spark: SparkSession, root: str) -> KeyedChanges:
    return KeyedChanges(spark, root, DAYS, ["id", "day"])


def _merged(days: DataFrame) -> DataFrame:
    last = F.max(F.struct("last_ts", "last_seq", "last_vc")).alias("last")
    return days.groupBy("id", "day").agg(F.min("first_ts").alias("first_ts"), last).select("id", "day", "first_ts", "last.*")


def start_sensor_days(spark: SparkSession, source_dir: str, target_root: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the first and last reading of each sensor and day from a stream of lines."""
    readings = parse_readings(line_stream(spark, source_dir, max_files_per_trigger)).valid
    day = F.expr(f"ts div {DAY} - IF(ts % {DAY} < 0, 1, 0)")  # rounded down, also before 1970
    target = _table(spark, target_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = _merged(batch.select("id", day.alias("day"), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"),
                                   F.col("seq").alias("last_seq"), F.col("vc").alias("last_vc"))).persist()
        try:
            target.merge(batch_id, new, lambda current: _merged(current.unionByName(new)))
        finally:
            new.unpersist()

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_outages(spark: SparkSession, target_root: str) -> DataFrame:
    """Silences of more than a day as of now: ``id, last_ts, next_ts, last_vc``.

    ``next_ts`` is NULL while a silence goes on, which is measured by the newest reading of all.
    """
    days = _table(spark, target_root).read()
    newest = days.agg(F.max("last_ts")).first()[0]
    following = F.lead("first_ts").over(Window.partitionBy("id").orderBy("day"))
    lasts = F.try_subtract(F.coalesce("next_ts", F.lit(newest).cast("bigint")), F.col("last_ts"))
    # a difference that no number holds is a silence, too
    return days.withColumn("next_ts", following).where(F.coalesce(lasts > DAY, F.lit(True))).select(
        "id", "last_ts", "next_ts", "last_vc")
