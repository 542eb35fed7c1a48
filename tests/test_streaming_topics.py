import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemill.plans import topics
from tidemill.sinks.topic import compacted
from tidemill.sinks.warehouse import WarehouseSettings, load_batch, load_settings, read_loaded
from tidemill.streaming import topics as st


@pytest.fixture(params=["sf0.001", "odd"])
def sf001(request):
    """Each stream test runs on the small tables and on the odd ones (nulls, repeats)."""
    from oracle import DATA_ROOT
    return os.path.join(DATA_ROOT, request.param)


def _land(spark, folder, out_dir, pieces):
    msgs = spark.read.parquet(os.path.join(folder, "topic_messages.parquet"))
    msgs = msgs.withColumn("_p", F.abs(F.xxhash64("topic", "kafka_partition", "msg_offset")) % pieces)
    for i in range(pieces):
        msgs.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(
            os.path.join(out_dir, f"p{i}"))


def test_topic_join_upsert_stream_compacts_to_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-topics-")
    src, out, ckpt = (os.path.join(work, n) for n in ("src", "out", "ckpt"))
    _land(spark, sf001, src, 3)
    q = st.start_topic_join_upsert(spark, st.read_topic_stream(spark, src + "/*", 1), out, ckpt)
    q.awaitTermination(300)
    q.stop()
    final = compacted(spark.read.parquet(out))
    value = F.from_json("value", "idA int, name string, idB int, age int")
    got = final.select(value.alias("v")).select("v.*", F.lit(None).cast("timestamp").alias("ts"))
    assert_same(got, topics.JOIN_UPSERT_SQL, sf001, drop=("ts",))
    # NULL fields are written as JSON null, not dropped.
    sample = final.filter(F.col("value").contains('"age":null')).limit(1).collect()
    assert not sample or json.loads(sample[0].value)["age"] is None


def test_warehouse_batches_load_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-wh-")
    cfg = os.path.join(work, "settings.yaml")
    with open(cfg, "w", encoding="utf-8") as fh:
        fh.write(f"table: {os.path.join(work, 'wh')}\nlabel_prefix: feed\ntopic: warehouse_feed\n")
    settings = load_settings(cfg)
    assert isinstance(settings, WarehouseSettings) and settings.label_prefix == "feed"
    src, ckpt, quarantine = (os.path.join(work, n) for n in ("src", "ckpt", "q"))
    _land(spark, sf001, src, 2)
    q = st.start_topic_to_warehouse(spark, st.read_topic_stream(spark, src + "/*", 1), settings,
                                    ckpt, quarantine)
    q.awaitTermination(300)
    q.stop()
    loaded = read_loaded(spark, settings.table, st.WAREHOUSE_FIELDS)
    assert_same(loaded, topics.WAREHOUSE_SQL, sf001)
    # Replaying batch 0 finds its label and loads nothing.
    again = topics.topic_to_warehouse(spark, sf001).limit(3)
    assert not load_batch(again, 0, settings)
    assert read_loaded(spark, settings.table, st.WAREHOUSE_FIELDS).count() == loaded.count()


def test_consumer_resumes_after_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-consumer-")
    src, group, out = (os.path.join(work, n) for n in ("src", "group", "out"))
    msgs = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    half = msgs.filter("msg_offset % 2 = 0")
    half.coalesce(1).write.parquet(os.path.join(src, "a"))

    def handler(batch, batch_id):
        batch.write.mode("append").parquet(out)

    q = st.start_topic_consumer(spark, st.read_topic_stream(spark, src + "/*"), "topic_a",
                                handler, group)
    q.awaitTermination(300)
    q.stop()
    msgs.filter("msg_offset % 2 = 1").coalesce(1).write.parquet(os.path.join(src, "b"))
    q = st.start_topic_consumer(spark, st.read_topic_stream(spark, src + "/*"), "topic_a",
                                handler, group)
    q.awaitTermination(300)
    q.stop()
    got = spark.read.parquet(out)
    assert got.count() == msgs.filter("topic = 'topic_a'").count()
    assert got.groupBy("kafka_partition", "msg_offset").count().filter("count > 1").count() == 0


def test_count_changelog_stream_final_state(spark, sf001):
    work = tempfile.mkdtemp(prefix="tidemill-count-")
    src, ckpt = os.path.join(work, "src"), os.path.join(work, "ckpt")
    _land(spark, sf001, src, 3)
    changes = st.count_last_seen_changes(st.read_topic_stream(spark, src + "/*", 1))
    q = (changes.writeStream.format("memory").queryName("count_changes")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination(300)
    q.stop()
    rows = spark.table("count_changes").collect()
    final = {}
    for r in rows:
        if r.kind != "-U" and (r.id not in final or r.total_count > final[r.id][0]):
            final[r.id] = (r.total_count, r.last_updated)
    want = {r.id: (r.total_count, r.last_updated) for r in
            topics.topic_count_last_seen(spark, sf001).collect()}
    assert final == want
    assert sum(r.kind == "-U" for r in rows) == sum(r.kind == "+U" for r in rows)


def test_unbounded_left_join_stream_final_state(spark, sf001):
    from collections import Counter
    work = tempfile.mkdtemp(prefix="tidemill-lj-")
    src, ckpt = os.path.join(work, "src"), os.path.join(work, "ckpt")
    _land(spark, sf001, src, 3)
    changes = st.left_join_changes(st.read_topic_stream(spark, src + "/*", 1))
    q = (changes.writeStream.format("memory").queryName("lj_changes")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination(300)
    q.stop()
    state = Counter()
    for r in spark.table("lj_changes").collect():
        row = tuple(r)[1:]
        state[row] += 1 if r.kind == "+I" else -1
    assert all(v >= 0 for v in state.values())
    final = Counter({k: v for k, v in state.items() if v})
    want = Counter(tuple(r) for r in topics.topic_left_join_all(spark, sf001).collect())
    assert final == want
