"""Streams whose input holds many different records or sensors, which must not cost a call each."""

import pytest
from pyspark.sql import functions as F

from tidemill.sources import cdc
from tidemill.streaming import cdc as stream
from tidemill.streaming.ranking import read_daily_top, start_daily_top
from tidemill.streaming.sensor_windows import read_sensor_windows, start_sensor_windows
from tidemill.streaming.staff import read_target, start_staff_jobs

RECORDS = 150_000
SECONDS = 60


def land_log(spark, path, row_ddl, db, table, row):
    """A made-up log: every record is inserted, then every third is deleted and the others rewritten."""
    steps = spark.range(2 * RECORDS).selectExpr("id AS msg_offset", f"id % {RECORDS} AS id", f"id >= {RECORDS} AS later")
    gone = F.expr("later AND id % 3 = 0")
    source = F.struct(F.lit(db), F.lit(table), F.lit("log.1"), F.col("msg_offset"), F.lit(0), F.col("msg_offset"), F.lit(False))
    image = F.expr(row).cast(row_ddl)
    steps.select("msg_offset", F.when(F.col("later"), image).alias("before"), F.when(~gone, image).alias("after"),
                 source.cast(cdc.SOURCE_DDL).alias("source"), F.when(gone, "d").when(F.col("later"), "u").otherwise("c").alias("op"),
                 F.col("msg_offset").alias("ts_ms")).write.parquet(path)


@pytest.fixture
def yield_log(spark, tmp_path):
    land_log(spark, str(tmp_path / "log" / "part"), cdc.YIELD_RECORD_DDL, "plant_ops", "yield_records",
             "struct(id, int(id % 3), int(1 + int(later)), timestamp_ntz'2024-10-01 00:00:00')")
    return str(tmp_path / "log" / "*")


def test_daily_ranks(spark, tmp_path, yield_log):
    query = start_daily_top(spark, yield_log, yield_log, str(tmp_path / "tables"), str(tmp_path / "checkpoint"))
    assert query.awaitTermination(SECONDS)
    rows = read_daily_top(spark, str(tmp_path / "tables")).orderBy("rank").collect()
    assert [tuple(row)[1:] for row in rows] == [(1, 1, 2 * RECORDS // 3), (2, 2, 2 * RECORDS // 3)]


def test_day_to_date_totals(spark, tmp_path, yield_log):
    query = stream.start_step_totals(spark, yield_log, str(tmp_path / "steps"), str(tmp_path / "checkpoint"))
    assert query.awaitTermination(SECONDS)
    rows = stream.read_day_to_date(spark, str(tmp_path / "steps")).orderBy("product_id").collect()
    assert [(row.product_id, row.sum_num, row.record_count) for row in rows] == [
        (product, 2 * RECORDS // 3, RECORDS // 3) for product in (1, 2)]


def test_staff_with_departments(spark, tmp_path):
    land_log(spark, str(tmp_path / "emp" / "part"), cdc.EMPLOYEE_DDL, "hr_core", "emp", "struct(id, int(id), 'Ann', int(id % 3))")
    land_log(spark, str(tmp_path / "dept" / "part"), cdc.DEPARTMENT_DDL, "hr_core", "dept", "struct(id, int(id), 'Lab')")
    query = start_staff_jobs(spark, str(tmp_path / "emp" / "*"), str(tmp_path / "dept" / "*"), str(tmp_path / "tables"),
                             str(tmp_path / "checkpoint"))
    assert query.awaitTermination(SECONDS)
    counts = read_target(spark, str(tmp_path / "tables"), "sys_emp_dept").groupBy("dept").count().collect()
    assert {row.dept: row["count"] for row in counts} == {"1-Lab": RECORDS // 3, "2-Lab": RECORDS // 3}


def test_sensor_windows(spark, tmp_path):
    # made-up readings: six of each sensor, two hours apart after the third
    spark.range(RECORDS).selectExpr("id AS seq", f"concat_ws(',', id % {RECORDS // 6}, id div {RECORDS // 6} + "
                                    f"7200 * int(id >= {RECORDS // 2}), 1) AS line").write.parquet(str(tmp_path / "lines" / "part"))
    query = start_sensor_windows(spark, str(tmp_path / "lines" / "*"), str(tmp_path / "windows"), str(tmp_path / "checkpoint"))
    assert query.awaitTermination(SECONDS)
    counts = read_sensor_windows(spark, str(tmp_path / "windows")).groupBy("kind", "n").count().collect()
    sensors = RECORDS // 6
    assert {(row.kind, row.n): row["count"] for row in counts} == {
        ("session", 3): 2 * sensors, ("count", 5): sensors, ("sliding_count", 2): sensors, ("sliding_count", 4): sensors,
        ("sliding_count", 5): sensors}
