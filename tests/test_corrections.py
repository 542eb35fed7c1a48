"""Published, corrected and rejected production, for batches of any size and after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import DATA_ROOT, assert_same
from tidemill.plans import replays
from tidemill.streaming.corrections import read_corrected_totals, start_corrected_totals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_batch(spark, folder):
    path = os.path.join(DATA_ROOT, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(replays.hourly_corrections(spark, path), replays.HOURLY_CORRECTIONS_SQL, path)


def test_batches_and_a_restart(spark, tmp_path):
    path = os.path.join(DATA_ROOT, "sf0.001")
    lines = spark.read.parquet(os.path.join(path, "production_lines.parquet"))
    last = lines.agg(F.max("seq")).first()[0]
    target = str(tmp_path / "totals")
    for first, end in ((0, 3), (3, 5)):
        for part in range(first, end):
            rows = lines.where((F.col("seq") > last * part // 5 - (part == 0)) & (F.col("seq") <= last * (part + 1) // 5))
            rows.coalesce(1).write.parquet(str(tmp_path / "lines" / f"part{part}"))
        start_corrected_totals(spark, str(tmp_path / "lines" / "*"), target, str(tmp_path / "checkpoint"),
                               max_files_per_trigger=1).awaitTermination()
    assert_same(read_corrected_totals(spark, target), replays.HOURLY_CORRECTIONS_SQL, path)
    published = spark.read.parquet(f"{target}/published").where("kind = 'total'")
    assert published.count() == published.select("name", "window_start").distinct().count()
    assert spark.read.parquet(f"{target}/rejected").where("kind <> 'rejected'").isEmpty()


def test_no_lines(spark, tmp_path):
    spark.createDataFrame([], "seq bigint, line string").write.parquet(str(tmp_path / "lines" / "part"))
    start_corrected_totals(spark, str(tmp_path / "lines" / "*"), str(tmp_path / "totals"),
                           str(tmp_path / "checkpoint")).awaitTermination()
    assert read_corrected_totals(spark, str(tmp_path / "totals")).isEmpty()
