"""Silences of sensors, reported, corrected and withdrawn as readings arrive."""

import os

import pytest

from oracle import DATA_ROOT, assert_same
from tidemill.plans import replays
from tidemill.streaming.outages import read_outages, start_sensor_days


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    path = os.path.join(DATA_ROOT, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(replays.sensor_outages(spark, path), replays.OUTAGES_SQL, path)


def test_late_readings_correct_and_withdraw(spark, tmp_path):
    day = 86_400
    steps = [
        (["a,-5,1", f"b,{3 * day},2", "a,0,3", "a,0,4"], {("a", 0, None, 4)}),
        ([f"a,{3 * day},5"], {("a", 0, 3 * day, 4)}),
        ([f"a,{day + 10},6"], {("a", 0, day + 10, 4), ("a", day + 10, 3 * day, 6)}),
        ([f"a,{day},7", f"a,{2 * day + 10},8"], set()),
    ]
    seq = 0
    for number, (lines, expected) in enumerate(steps):
        rows = [(seq + i, line) for i, line in enumerate(lines)]
        seq += len(lines)
        spark.createDataFrame(rows, "seq bigint, line string").coalesce(1).write.parquet(str(tmp_path / "lines" / f"part{number}"))
        start_sensor_days(spark, str(tmp_path / "lines" / "*"), str(tmp_path / "days"), str(tmp_path / "checkpoint")).awaitTermination()
        assert {tuple(row) for row in read_outages(spark, str(tmp_path / "days")).collect()} == expected
