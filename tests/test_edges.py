"""Inputs at the edge of what the decoders and windows accept; all lines are made up for the tests."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from tidemill.functions import json as js
from tidemill.functions.parse import strict_int, strict_timestamp_ntz
from tidemill.operators.ranking import ordered_positions
from tidemill.plans import outputs, production, sensors, topics

BIGGEST, SMALLEST = (1 << 63) - 1, -(1 << 63)


def column(spark, values, expression):
    rows = spark.createDataFrame([Row(n=n, v=v) for n, v in enumerate(values)], "n int, v string")
    return [r[0] for r in rows.orderBy("n").select(expression).collect()]


def test_a_final_line_ending_is_no_part_of_a_number_or_time(spark):
    assert column(spark, ["5", "5\r", "5\n", "-7"], strict_int("v")) == [5, None, None, -7]
    times = column(spark, ["2024-10-01 00:00:00", "2024-10-01 00:00:00\n"], strict_timestamp_ntz("v").isNotNull())
    assert times == [True, False]


def test_json_is_one_value_and_nothing_else(spark):
    texts = ['{"id":1}', ' {"id":1} ', '{"id":1} junk', '{"id":1},2', '{"id":1}]', "", None, '{"id":1},"end"]']
    assert column(spark, texts, js.is_object(js.parse("v"))) == [True, True] + [False] * 6


def test_long_fractions_are_truncated(spark):
    values = ["1.99999999999", "-1.99999999999", "2.5e0", "7", '"8"', "null"]
    assert column(spark, values, js.lenient_integer(js.parse("v"))) == [1, -1, 2, 7, 8, 0]


def test_window_jobs_take_any_valid_time(spark, tmp_path):
    times = [BIGGEST, SMALLEST, 1_728_000_000_000, 1_728_000_020_000, 100, 101, 5000]
    lines = [Row(seq=n, line=f"ws_0001,{ts},{n + 1}") for n, ts in enumerate(times)]
    spark.createDataFrame(lines, "seq long, line string").write.parquet(str(tmp_path / "sensor_lines.parquet"))
    expected = {"tumbling_sum": 5, "session_sum": 5, "unkeyed_window_totals": 5, "late_data_audit": 5}
    for name, windows in expected.items():
        out = getattr(sensors, name)(spark, str(tmp_path))
        start = next(c for c in out.columns if c.endswith("_start"))
        starts = [r[0] for r in out.select(F.col(start).cast("string")).collect()]
        assert len(starts) == len(set(starts)) == windows, name
        if "sum_vc" in out.columns and name != "late_data_audit":
            assert out.agg(F.sum("sum_vc")).first()[0] == sum(range(1, 8)), name
    sliding = sensors.sliding_sum(spark, str(tmp_path)).select(F.col("window_start").cast("string"), "n").collect()
    assert len({r[0] for r in sliding}) == len(sliding)
    assert [r.n for r in sliding if r[0] is None] == [2]


def test_positions_are_dense_beside_other_columns(spark):
    df = spark.range(300_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("o"), F.col("id").alias("more"))
    out = ordered_positions(df, "g", ["o"])
    for row in out.groupBy("g").agg(F.countDistinct("pos").alias("n"), F.max("pos").alias("top")).collect():
        assert (row.n, row.top) == (150_000, 149_999)


def test_every_message_gets_its_processing_time(spark, sf001):
    stamped = topics.processing_time_stamp(spark, sf001)
    assert stamped.where("proc_time IS NOT NULL").count() == spark.read.parquet(f"{sf001}/topic_messages.parquet").count()


def test_sql_over_views_runs_the_given_text(spark, sf001):
    total = outputs.sql_over_views(spark, sf001, "SELECT id, sum(vc) AS vc FROM readings GROUP BY id")
    direct = sensors.global_window_totals(spark, sf001)
    assert {tuple(r) for r in total.collect()} == {(r.id, r.sum_vc) for r in direct.collect()}


def test_sql_over_views_reports_products_by_default(spark, sf001):
    report = outputs.sql_over_views(spark, sf001).agg(F.sum("records"), F.sum("quantity")).first()
    made = production.records(spark, sf001).where("name IS NOT NULL").agg(F.count("*"), F.sum("quantity")).first()
    assert tuple(report) == tuple(made)
