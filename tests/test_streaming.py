import os
import tempfile

import pytest

from pyspark.sql import functions as F

from oracle import assert_same
from tidemill.plans import cdc_yield
from tidemill.streaming import cdc as stream


def _land_in_pieces(spark, folder, out_dir, pieces, start=0, stop=None):
    """Write the yield log as several files, in shuffled row order, to a source folder."""
    env = spark.read.parquet(os.path.join(folder, "yield_log.parquet"))
    env = env.withColumn("_piece", F.abs(F.xxhash64("msg_offset", F.lit(7))) % pieces)
    for i in range(start, stop if stop is not None else pieces):
        (env.filter(F.col("_piece") == i).drop("_piece").coalesce(1)
         .write.parquet(os.path.join(out_dir, f"part_{i:03d}")))


def test_daily_yield_stream_equals_batch_and_resumes(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-stream-")
    src, target, ckpt = (os.path.join(work, n) for n in ("src", "target", "ckpt"))
    os.makedirs(src)
    _land_in_pieces(spark, sf001, src, 6, 0, 3)
    q = stream.start_daily_yield(spark, src + "/*", target, ckpt, max_files_per_trigger=1)
    q.awaitTermination(300)
    q.stop()
    _land_in_pieces(spark, sf001, src, 6, 3, 6)
    q = stream.start_daily_yield(spark, src + "/*", target, ckpt, max_files_per_trigger=2)
    q.awaitTermination(300)
    q.stop()
    got = stream.read_daily_yield(spark, target)
    assert_same(got, cdc_yield.DAILY_YIELD_SQL, sf001, drop=("update_time",))


def test_daily_statistics_stream_labels_window_end(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-stats-")
    src, target, ckpt = (os.path.join(work, n) for n in ("src", "target", "ckpt"))
    os.makedirs(src)
    _land_in_pieces(spark, sf001, src, 2)
    q = stream.start_daily_yield(spark, src + "/*", target, ckpt, max_files_per_trigger=1,
                                 label="end")
    q.awaitTermination(300)
    q.stop()
    assert_same(stream.read_daily_statistics(spark, target), cdc_yield.DAILY_WINDOW_TOTALS_SQL,
                sf001)


def test_daily_yield_stream_on_odd_tables(spark):
    from oracle import DATA_ROOT
    odd = os.path.join(DATA_ROOT, "odd")
    work = tempfile.mkdtemp(prefix="tidemill-odd-")
    src, target, ckpt = (os.path.join(work, n) for n in ("src", "target", "ckpt"))
    os.makedirs(src)
    _land_in_pieces(spark, odd, src, 4)
    q = stream.start_daily_yield(spark, src + "/*", target, ckpt, max_files_per_trigger=1)
    q.awaitTermination(300)
    q.stop()
    assert_same(stream.read_daily_yield(spark, target), cdc_yield.DAILY_YIELD_SQL, odd,
                drop=("update_time",))
