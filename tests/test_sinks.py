import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import duck
from tidemill.plans import outputs
from tidemill.sinks.jdbc import merge_statement, mysql_statements


@pytest.mark.parametrize("source,table", [("sensor_lines", "sensor_lines"),
                                          ("production_lines", "production_lines")])
def test_decode_writes_valid_and_quarantine(spark, sf001, source, table):
    work = tempfile.mkdtemp(prefix="tidemill-q-")
    valid, quarantine = os.path.join(work, "valid"), os.path.join(work, "quarantine")
    outputs.decode_to_tables(spark, sf001, source, valid, quarantine)
    total = duck(sf001).sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
    n_valid = spark.read.parquet(valid).count()
    rejected = spark.read.parquet(quarantine)
    assert n_valid + rejected.count() == total
    assert set(rejected.columns) >= {"seq", "line", "reason"}


def test_strict_mode_fails_on_bad_line(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-q-")
    with pytest.raises(Exception):
        outputs.decode_to_tables(spark, sf001, "sensor_lines", os.path.join(work, "v"),
                                 os.path.join(work, "q"), strict=True)


def test_tagged_and_topic_quarantine(spark, sf01):
    work = tempfile.mkdtemp(prefix="tidemill-q-")
    outputs.decode_to_tables(spark, sf01, "tagged_files", os.path.join(work, "tv"),
                             os.path.join(work, "tq"))
    outputs.decode_to_tables(spark, sf01, "topic_a", os.path.join(work, "av"),
                             os.path.join(work, "aq"))
    assert spark.read.parquet(os.path.join(work, "tq")).count() > 0
    bad = duck(sf01).sql(
        "SELECT count(*) FROM topic_messages WHERE topic = 'topic_a' AND (payload IS NULL OR "
        "TRY_CAST(payload AS JSON) IS NULL OR json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT')"
    ).fetchall()[0][0]
    assert bad > 0
    assert spark.read.parquet(os.path.join(work, "aq")).count() == bad


def test_merge_statement_shape():
    sql = merge_statement("yield_sum", "yield_sum_staging", ["product_id", "records_date"],
                          ["product_id", "records_date", "sum_num", "sum_count"])
    assert sql.startswith("MERGE INTO yield_sum t USING yield_sum_staging s ON (")
    assert "t.product_id = s.product_id AND t.records_date = s.records_date" in sql
    assert "WHEN MATCHED AND s._delete = TRUE THEN DELETE" in sql
    assert "UPDATE SET sum_num = s.sum_num, sum_count = s.sum_count" in sql


def test_mysql_statements_delete_then_upsert():
    delete, upsert = mysql_statements("records", "records_staging", ["id"], ["id", "num"])
    assert delete == "DELETE t FROM records t JOIN records_staging s ON t.id = s.id WHERE s._delete"
    assert upsert == ("INSERT INTO records (id, num) SELECT s.id, s.num FROM records_staging s "
                      "WHERE NOT s._delete ON DUPLICATE KEY UPDATE records.num = s.num")


def test_fan_out_sends_changes_to_every_output(spark, sf001):
    from tidemill.sinks.fanout import fan_out, files_output
    work = tempfile.mkdtemp(prefix="tidemill-fan-")
    seen = {}
    changes = outputs.fan_out_sinks(spark, sf001)
    fan_out(changes, {"files": files_output(os.path.join(work, "json")),
                      "count": lambda df: seen.update(n=df.count(),
                                                      labels={r.label for r in df.select("label").distinct().collect()})})
    written = spark.read.json(os.path.join(work, "json"))
    assert written.count() == changes.count() == seen["n"]
    assert seen["labels"] == {"count"}
    assert set(written.columns) >= {"is_add", "row", "label"}


def test_folder_readers_match_tables(spark, sf001, tmp_path):
    from tidemill.sources import tagged
    from tidemill.sources.textfiles import file_inventory, read_text_folder
    for table in ("order_lines", "product_lines"):
        rows = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).orderBy(
            "file_name", "line_no").collect()
        files = {}
        for r in rows:
            files.setdefault(r.file_name, []).append(r.line)
        for name, lines in files.items():
            (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    from_folder = tagged.scan(tagged.lines_of_folder(spark, str(tmp_path))).valid
    from tidemill.plans import orders
    want = orders.tagged_file_scan(spark, sf001)
    assert sorted(map(tuple, from_folder.collect())) == sorted(map(tuple, want.collect()))
    inventory = file_inventory(read_text_folder(spark, str(tmp_path)))
    assert inventory.count() == len(list(tmp_path.iterdir()))
    assert inventory.filter(F.col("size") <= 0).count() == 0
