"""SQL text over topics gives the same rows from a stream of messages as from their table."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import DATA_ROOT
from tidemill.plans import replays, topics
from tidemill.sources.topics import explode_user_arrays, of_topic
from tidemill.streaming import sql as topic_sql


def sorted_rows(df):
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_profile(spark, folder):
    path = os.path.join(DATA_ROOT, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    messages = of_topic(topics.messages(spark, path), "user_batch")
    expected = explode_user_arrays(messages, ["publish_time"]).groupBy("age").agg(
        F.count("*").alias("users"), F.max("publish_time").alias("last_seen"))
    assert sorted_rows(replays.topic_report(spark, path)) == sorted_rows(expected)


@pytest.mark.parametrize("sql, aggregates", [
    ("SELECT publish_time, inline(users) FROM user_batch", False),
    ("SELECT id, name, msg_offset FROM topic_a WHERE id < 50", False),
    ("SELECT name, count(*) AS n FROM topic_a GROUP BY name HAVING count(*) < 0", True),
    ("SELECT name, count(*) AS n, max(age) AS oldest FROM warehouse_feed GROUP BY name", True),
])
def test_stream_equals_table(spark, sql, aggregates):
    path = os.path.join(DATA_ROOT, "sf0.001")
    streamed = sorted_rows(replays.topic_report(spark, path, sql, aggregates))
    topic_sql.register_topic_views(topics.messages(spark, path))
    assert streamed == sorted_rows(spark.sql(sql))
    assert streamed or "HAVING" in sql


def test_users_of_odd_payloads(spark):
    # made-up payloads, some of them broken on purpose
    payloads = [None, "", "[", "{}", "[]", '[{"id":1,"name":"a","age":"7"},{"id":1,"name":"a"},3,null]',
                '[{"id":null,"name":null,"age":-2.9},{"id":2,"name":"b","age":99999999999}]']
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string").select(topic_sql.users("payload")).collect()
    assert [None if r[0] is None else [tuple(u) for u in r[0]] for r in rows] == [
        None, None, None, None, [], [(1, "a", 7)], [(0, "null", -2), (2, "b", 0)]]


def test_a_table_is_no_stream(spark, tmp_path):
    with pytest.raises(ValueError):
        topic_sql.start_sql(spark, "SELECT 1", str(tmp_path / "t"), str(tmp_path / "c"), False)
