import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemill.plans import sensors
from tidemill.streaming import windows as sw


@pytest.fixture(params=["sf0.001", "odd"])
def sf001(request):
    """Each stream test runs on the small tables and on the odd ones (nulls, repeats)."""
    from oracle import DATA_ROOT
    return os.path.join(DATA_ROOT, request.param)


def _land_lines(spark, folder, table, out_dir, pieces):
    """Land a line table in arrival (seq) order as consecutive files."""
    lines = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    bounds = lines.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // pieces + 1
    for i in range(pieces):
        lo = bounds[0] + i * step
        (lines.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1)
         .write.parquet(os.path.join(out_dir, f"p{i:03d}")))


def test_stream_interval_join_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-join-")
    r_dir, n_dir, out, ckpt = (os.path.join(work, n) for n in ("r", "n", "out", "ckpt"))
    _land_lines(spark, sf001, "sensor_lines", r_dir, 1)
    _land_lines(spark, sf001, "sensor_name_lines", n_dir, 1)
    q = sw.start_sensor_join(spark, r_dir + "/*", n_dir + "/*", out, ckpt,
                             delay_seconds=400 * 86400)
    q.awaitTermination(300)
    q.stop()
    got = spark.read.parquet(out)
    assert_same(got, sensors.SENSOR_JOIN_SQL, sf001)


def test_append_windows_match_batch_when_nothing_is_late(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-win-")
    src, out, ckpt = (os.path.join(work, n) for n in ("src", "out", "ckpt"))
    _land_lines(spark, sf001, "sensor_lines", src, 1)
    # A far-future reading closes every real window (made up for the test).
    spark.createDataFrame([(10**15, "ws_0001,4102444800,1")], "seq bigint, line string") \
        .coalesce(1).write.parquet(os.path.join(src, "zz_sentinel"))
    q = sw.start_window_sums(spark, src + "/*", out, ckpt, delay_seconds=400 * 86400,
                             max_files_per_trigger=1)
    q.awaitTermination(300)
    q.stop()
    q = sw.start_window_sums(spark, src + "/*", out, ckpt, delay_seconds=400 * 86400)
    q.awaitTermination(300)
    q.stop()
    got = spark.read.parquet(out).filter(F.col("window_start") < "2100-01-01").drop("n")
    assert_same(got, sensors.TUMBLING_SUM_SQL, sf001)


def test_production_event_windows_match_batch_in_arrival_order(spark, sf001):
    from tidemill.plans import production
    work = tempfile.mkdtemp(prefix="tidemill-prod-")
    src, out, ckpt = (os.path.join(work, n) for n in ("src", "out", "ckpt"))
    # One file per arrival slice, so the watermark advances between micro-batches.
    _land_lines(spark, sf001, "production_lines", src, 12)
    # A far-future record closes the last windows (made up for the test).
    spark.createDataFrame([(10**15, "1,sentinel,1,2099-01-01 00:00:00")], "seq bigint, line string") \
        .coalesce(1).write.parquet(os.path.join(src, "zz_sentinel"))
    q = sw.start_production_windows(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    q.awaitTermination(300)
    q.stop()
    got = spark.read.parquet(out).filter(F.col("name") != "sentinel")
    want = production.production_event_window_sum(spark, sf001)
    # A stream drops late rows only per micro-batch, so it keeps at least what the
    # per-record batch rule keeps; every window the batch job emits must be there.
    missing = want.select("name", "window_start").subtract(got.select("name", "window_start"))
    assert missing.count() == 0


def test_processing_stats_stream_runs(spark, sf001):
    from tidemill.sources.lines import parse_production
    work = tempfile.mkdtemp(prefix="tidemill-proc-")
    src = os.path.join(work, "src")
    _land_lines(spark, sf001, "production_lines", src, 2)
    stats = sw.production_processing_stats(parse_production(sw.line_stream(spark, src + "/*")).valid)
    q = (stats.writeStream.outputMode("update").format("memory").queryName("proc_stats")
         .option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    q.stop()
    total = spark.table("proc_stats").groupBy().sum("record_count").first()[0]
    assert total == parse_production(spark.read.parquet(
        os.path.join(sf001, "production_lines.parquet"))).valid.count()


def test_running_streams_equal_batch(spark, sf001):
    from tidemill.sources.lines import parse_readings
    from tidemill.streaming import running as sr
    work = tempfile.mkdtemp(prefix="tidemill-running-")
    src = os.path.join(work, "src")
    _land_lines(spark, sf001, "sensor_lines", src, 4)
    jobs = {"level": (sr.running_level_stream, sensors.running_level),
            "top3": (sr.running_top3_stream, sensors.running_top3),
            "hist": (sr.running_histogram_stream, sensors.running_histogram),
            "ttl": (sr.ttl_histogram_stream, sensors.state_ttl_histogram)}
    for name, (stream_job, batch_job) in jobs.items():
        readings = parse_readings(sw.line_stream(spark, src + "/*", 1)).valid
        q = (stream_job(readings).writeStream.format("memory").queryName(f"run_{name}")
             .option("checkpointLocation", os.path.join(work, f"ckpt_{name}"))
             .trigger(availableNow=True).start())
        q.awaitTermination(300)
        q.stop()
        got = sorted(tuple(r) for r in spark.table(f"run_{name}").collect())
        want = sorted(tuple(r) for r in batch_job(spark, sf001).collect())
        assert got == want, name


def test_first_per_window_stream_equals_batch(spark, sf001):
    from tidemill.sources.lines import parse_readings
    work = tempfile.mkdtemp(prefix="tidemill-first-")
    src = os.path.join(work, "src")
    _land_lines(spark, sf001, "sensor_lines", src, 3)
    spark.createDataFrame([(10**15, "ws_0001,4102444800,1")], "seq bigint, line string") \
        .coalesce(1).write.parquet(os.path.join(src, "zz_sentinel"))
    readings = sw.with_event_time(parse_readings(sw.line_stream(spark, src + "/*", 1)).valid,
                                  400 * 86400)
    q = (sw.first_per_window(readings).writeStream.outputMode("append").format("memory")
         .queryName("first_win").option("checkpointLocation", os.path.join(work, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    q.stop()
    got = spark.table("first_win").filter(F.col("window_start") < "2100-01-01")
    assert_same(got, sensors.TUMBLING_FIRST_SQL, sf001)
