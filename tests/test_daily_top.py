"""Daily ranks kept from a snapshot and a log, whichever is read first, and after a restart."""

import os

import pytest

from oracle import DATA_ROOT, assert_same
from tidemill.plans import replays
from tidemill.streaming.ranking import read_daily_top, start_daily_top


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_run(spark, folder):
    path = os.path.join(DATA_ROOT, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(replays.daily_top_products(spark, path), replays.DAILY_TOP_SQL, path)


@pytest.mark.parametrize("snapshot_first", [True, False])
def test_handover_with_a_restart(spark, tmp_path, snapshot_first):
    path = os.path.join(DATA_ROOT, "sf0.001")
    log = spark.read.parquet(os.path.join(path, "yield_log.parquet"))
    snapshot, changes = log.where("op = 'r'").coalesce(1), log.where("op <> 'r'").coalesce(1)
    halves = [changes.where("msg_offset % 2 = 0"), changes.where("msg_offset % 2 = 1")]
    empty = log.limit(0)
    steps = [(snapshot, halves[0]), (empty, halves[1])] if snapshot_first else [(empty, halves[1]), (snapshot, halves[0])]
    for number, (rows, logged) in enumerate(steps):
        rows.write.parquet(str(tmp_path / "snapshot" / f"part{number}"))
        logged.write.parquet(str(tmp_path / "log" / f"part{number}"))
        start_daily_top(spark, str(tmp_path / "snapshot" / "*"), str(tmp_path / "log" / "*"), str(tmp_path / "tables"),
                        str(tmp_path / "checkpoint")).awaitTermination()
    assert_same(read_daily_top(spark, str(tmp_path / "tables")), replays.DAILY_TOP_SQL, path)
