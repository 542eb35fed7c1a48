"""Sensor and production line streams: event time, watermarked windows, early
firing, processing-time windows and a time-bounded stream join.

Event time must be a TIMESTAMP (not TIMESTAMP_NTZ) for ``withWatermark``; the
session zone is UTC, so the wall times match the batch jobs' NTZ values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.time import is_representable
from tidemill.sources.lines import parse_production, parse_readings, parse_sensor_names

LINES_SCHEMA = "seq bigint, line string"


def line_stream(spark: SparkSession, source_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw lines (``seq, line``) as a stream with a declared schema."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a socket (development only); ``seq`` is the arrival time in micros."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.unix_micros(F.current_timestamp()).alias("seq"),
                      F.col("value").alias("line"))


def with_event_time(readings: DataFrame, delay_seconds: int, ts: str = "ts") -> DataFrame:
    """Add ``event_time`` from epoch seconds and a watermark trailing it by ``delay_seconds``.

    A time that no timestamp can hold gives NULL: such readings pass, but belong to no window.
    """
    return (readings.withColumn("event_time", F.when(is_representable(ts), F.timestamp_seconds(F.col(ts))))
            .withWatermark("event_time", f"{delay_seconds} seconds"))


def with_processing_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Stamp rows with the processing time (one value per micro-batch)."""
    return df.withColumn(name, F.current_timestamp())


def windowed_sums(readings: DataFrame, size_seconds: int, slide_seconds: int | None = None
                  ) -> DataFrame:
    """Sum and count of ``vc`` per sensor and event-time window (tumbling or sliding)."""
    slide = f"{slide_seconds} seconds" if slide_seconds else None
    w = (F.window("event_time", f"{size_seconds} seconds", slide) if slide
         else F.window("event_time", f"{size_seconds} seconds"))
    return (readings.groupBy("id", w.alias("w"))
            .agg(F.sum(F.col("vc").cast("bigint")).alias("sum_vc"), F.count(F.lit(1)).alias("n"))
            .select("id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "sum_vc", "n"))


def start_window_sums(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      size_seconds: int = 10, delay_seconds: int = 5,
                      slide_seconds: int | None = None, early_firing_seconds: int | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Windowed sums over a sensor line stream.

    Without early firing the query runs in append mode: a window is written once,
    when the watermark passes its end, and readings later than that are dropped.
    With ``early_firing_seconds`` it runs in update mode on that trigger: each
    trigger writes the provisional totals of the windows that changed, and the
    last write of a window is its final total.
    """
    readings = with_event_time(
        parse_readings(line_stream(spark, source_dir, max_files_per_trigger)).valid, delay_seconds)
    sums = windowed_sums(readings, size_seconds, slide_seconds)
    early = early_firing_seconds is not None
    writer = (sums.writeStream.outputMode("update" if early else "append")
              .option("checkpointLocation", checkpoint_dir))
    if early:
        writer = writer.foreachBatch(
            # a folder per batch, so that a replayed batch replaces itself
            lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}"))
        writer = writer.trigger(processingTime=f"{early_firing_seconds} seconds")
    else:
        writer = writer.format("parquet").option("path", sink_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="10 seconds")
    return writer.start()


def stream_interval_join(readings: DataFrame, names: DataFrame, within_seconds: int = 10
                         ) -> DataFrame:
    """Readings joined to name records of the same sensor at most ``within_seconds`` apart.

    Both sides carry watermarks, so the time-range condition lets Spark drop join
    state once no future row can match it.
    """
    r = readings.select(F.col("seq").alias("reading_seq"), "id", "vc",
                        F.col("event_time").alias("r_time"))
    n = names.select(F.col("seq").alias("name_seq"), F.col("id").alias("n_id"), "name",
                     F.col("event_time").alias("n_time"))
    cond = ((r["id"] == n["n_id"])
            & (n["n_time"] >= r["r_time"] - F.expr(f"INTERVAL {within_seconds} SECONDS"))
            & (n["n_time"] <= r["r_time"] + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    return r.join(n, cond, "inner").select("reading_seq", "name_seq", "id", "vc", "name")


def start_sensor_join(spark: SparkSession, readings_dir: str, names_dir: str, sink_dir: str,
                      checkpoint_dir: str, within_seconds: int = 10, delay_seconds: int = 60,
                      available_now: bool = True):
    readings = with_event_time(parse_readings(line_stream(spark, readings_dir)).valid,
                               delay_seconds)
    names = with_event_time(parse_sensor_names(line_stream(spark, names_dir)).valid,
                            delay_seconds)
    writer = (stream_interval_join(readings, names, within_seconds).writeStream
              .format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def production_event_windows(records: DataFrame, size_seconds: int = 10,
                             delay_seconds: int = 5) -> DataFrame:
    """Event-time window totals per product name under a watermark (append mode).

    Each window is dated by its first arriving record; records behind the
    watermark once their window has closed are dropped by Spark.
    """
    timed = (records.withColumn("event_time", F.col("date").cast("timestamp"))
             .withWatermark("event_time", f"{delay_seconds} seconds"))
    return (timed.groupBy("name", F.window("event_time", f"{size_seconds} seconds").alias("w"))
            .agg(F.min_by("date", "seq").alias("_first"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total"))
            .select("name", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.to_date("_first").alias("first_date"), "total"))


def production_processing_stats(records: DataFrame, size_seconds: int = 5) -> DataFrame:
    """Per name, record date and processing-time window: sum, count and the last
    arrived record's id and time (update mode; processing time has no watermark)."""
    stamped = records.withColumn("_proc", F.current_timestamp())
    return (stamped.groupBy("name", F.to_date("date").alias("records_date"),
                            F.window("_proc", f"{size_seconds} seconds").alias("w"))
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("sum_quantity"),
                 F.count(F.lit(1)).alias("record_count"),
                 F.max_by(F.struct("id", "date"), "seq").alias("_last"))
            .select("name", "records_date", F.col("w.start").alias("window_start"),
                    "sum_quantity", "record_count", F.col("_last.id").alias("last_id"),
                    F.col("_last.date").alias("last_date")))


def start_production_windows(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, size_seconds: int = 10,
                             delay_seconds: int = 5, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Event-time window totals of a production line stream, appended as windows close."""
    records = parse_production(line_stream(spark, source_dir, max_files_per_trigger)).valid
    writer = (production_event_windows(records, size_seconds, delay_seconds).writeStream
              .outputMode("append").format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def first_per_window(readings: DataFrame, size_seconds: int = 10) -> DataFrame:
    """The earliest-arriving reading per sensor and event-time window (append mode)."""
    return (readings.groupBy("id", F.window("event_time", f"{size_seconds} seconds").alias("w"))
            .agg(F.min_by(F.struct("seq", "vc"), "seq").alias("_first"))
            .select("id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("_first.seq").alias("first_seq"), F.col("_first.vc").alias("vc")))


def unkeyed_window_totals(readings: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Totals across all sensors per event-time window, with an approximate sensor count
    (a streaming aggregate cannot count distinct values exactly)."""
    return (readings.groupBy(F.window("event_time", f"{size_seconds} seconds").alias("w"))
            .agg(F.sum(F.col("vc").cast("bigint")).alias("sum_vc"), F.count(F.lit(1)).alias("n"),
                 F.approx_count_distinct("id").alias("sensors"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "sum_vc", "n",
                    "sensors"))
