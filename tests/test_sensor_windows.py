"""Sensor windows kept by a stream, for batches of any size and after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import DATA_ROOT, assert_same
from tidemill.plans import replays
from tidemill.streaming.sensor_windows import read_sensor_windows, start_sensor_windows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_batch(spark, folder):
    path = os.path.join(DATA_ROOT, folder)
    assert_same(replays.sensor_windows_so_far(spark, path), replays.SENSOR_WINDOWS_SQL, path)


@pytest.mark.parametrize("files_at_once", [1, 3])
def test_batches_and_a_restart(spark, tmp_path, files_at_once):
    path = os.path.join(DATA_ROOT, "sf0.001")
    lines = spark.read.parquet(os.path.join(path, "sensor_lines.parquet"))
    last = lines.agg(F.max("seq")).first()[0]
    for first, end in ((0, 4), (4, 7)):
        for part in range(first, end):
            rows = lines.where((F.col("seq") > last * part // 7 - (part == 0)) & (F.col("seq") <= last * (part + 1) // 7))
            rows.coalesce(1).write.parquet(str(tmp_path / "lines" / f"part{part}"))
        start_sensor_windows(spark, str(tmp_path / "lines" / "*"), str(tmp_path / "windows"), str(tmp_path / "checkpoint"),
                             max_files_per_trigger=files_at_once).awaitTermination()
    assert_same(read_sensor_windows(spark, str(tmp_path / "windows")), replays.SENSOR_WINDOWS_SQL, path)
