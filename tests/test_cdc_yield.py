import json

from pyspark.sql import functions as F

from oracle import assert_same, assert_same_large, duck
from tidemill.plans import cdc_yield as q


def test_daily_yield_matches_recompute(spark, sf01):
    assert_same(q.cdc_daily_yield(spark, sf01), q.DAILY_YIELD_SQL, sf01, drop=("update_time",))


def test_replica(spark, sf01):
    assert_same(q.cdc_yield_replica(spark, sf01), q.YIELD_REPLICA_SQL, sf01)


def test_daily_window_totals(spark, sf01):
    assert_same(q.cdc_daily_window_totals(spark, sf01), q.DAILY_WINDOW_TOTALS_SQL, sf01)


def test_changelog(spark, sf01):
    assert_same(q.cdc_yield_changelog(spark, sf01), q.YIELD_CHANGELOG_SQL, sf01)


def test_capture_select_initial(spark, sf01):
    assert_same(q.cdc_capture_select(spark, sf01), q.CAPTURE_SELECT_SQL, sf01)


def test_capture_select_latest_keeps_only_log_changes(spark, sf01):
    start = 1729500000000
    got = q.cdc_capture_select(spark, sf01, mode="latest", start_ms=start)
    assert got.filter(~F.col("op").isin("c", "u", "d")).count() == 0
    expected = duck(sf01).sql(
        "SELECT count(DISTINCT msg_offset) FROM yield_log WHERE struct_extract(source,'db')="
        "'plant_ops' AND struct_extract(source,'table')='yield_records' AND op IN ('c','u','d') "
        f"AND struct_extract(source,'ts_ms') >= {start}").fetchall()[0][0]
    assert got.count() == expected


def test_after_image_and_classify(spark, sf01):
    assert_same(q.cdc_after_image(spark, sf01), q.AFTER_IMAGE_SQL, sf01)
    assert_same(q.cdc_classify(spark, sf01), q.CLASSIFY_SQL, sf01)


def test_insert_json_round_trip(spark, sf01):
    rows = q.cdc_insert_json(spark, sf01).collect()
    con = duck(sf01)
    images = {r[0]: r[1] for r in con.sql(
        "SELECT msg_offset, CASE WHEN after IS NOT NULL AND before IS NULL THEN "
        "CAST(to_json(after) AS VARCHAR) END FROM yield_log").fetchall()}
    assert len(rows) == con.sql("SELECT count(*) FROM yield_log").fetchall()[0][0]
    for r in rows:
        exp = images[r.msg_offset]
        if exp is None:
            assert r.json == "{}"
        else:
            want = {k: v for k, v in json.loads(exp).items() if v is not None}
            if "production_date" in want:
                want["production_date"] = want["production_date"].replace("T", " ")[:19]
            assert json.loads(r.json) == want


def test_cumulate_totals_small(spark, sf001):
    assert_same_large(q.cdc_cumulate_totals(spark, sf001), q.CUMULATE_TOTALS_SQL, sf001)
