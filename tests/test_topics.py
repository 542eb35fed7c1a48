import json

import pytest

from oracle import assert_same, duck
from tidemill.plans import topics as q

CASES = [
    (q.topic_join_upsert, q.JOIN_UPSERT_SQL),
    (q.topic_left_join_all, q.LEFT_JOIN_ALL_SQL),
    (q.topic_count_last_seen, q.COUNT_LAST_SEEN_SQL),
    (q.topic_name_count_windows, q.NAME_COUNT_WINDOWS_SQL),
    (q.topic_values_from_offset, q.VALUES_FROM_OFFSET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_job_matches_duckdb(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01, drop=("ts",))


def _brute_user_rows(payload):
    # Element rules written out in plain Python as an independent check.
    try:
        value = json.loads(payload) if payload and payload.strip() else None
    except ValueError:
        return []
    if not isinstance(value, list):
        return []

    def as_int(x):
        if isinstance(x, bool) or x is None:
            return 0
        if isinstance(x, int):
            return x
        if isinstance(x, float):
            return int(x)
        if isinstance(x, str):
            s = x[1:] if x[:1] in "+-" else x
            return int(x) if s.isdigit() and s.isascii() else 0
        return 0

    out = []
    for pos, e in enumerate(value):
        if not isinstance(e, dict) or not {"id", "name", "age"} <= e.keys():
            continue
        name = e["name"] if isinstance(e["name"], str) else json.dumps(e["name"])
        out.append((pos, as_int(e["id"]), name, as_int(e["age"])))
    return out


def test_user_batch_explode_brute_force(spark, sf01):
    rows = duck(sf01).sql("SELECT kafka_partition, msg_offset, payload FROM topic_messages "
                          "WHERE topic = 'user_batch'").fetchall()
    expected = sorted((p, o, *r) for p, o, payload in rows for r in _brute_user_rows(payload))
    got = sorted(tuple(r) for r in q.user_batch_explode(spark, sf01).collect())
    assert got == expected


def test_user_batch_edge_cases(spark):
    from tidemill.sources.topics import explode_user_arrays
    payloads = ['{"id":1}', '[{', '[{"id":2}]', '[{"id":1.9,"name":null,"age":"x"}]',
                '[{"id":-2.7,"name":5,"age":"12"}]', None, "", '[1, "a"]']
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)],
                               "kafka_partition int, msg_offset bigint, payload string")
    got = sorted((r.msg_offset, r.id, r.name, r.age) for r in
                 explode_user_arrays(df, ["kafka_partition", "msg_offset"]).collect())
    assert got == [(3, 1, "null", 0), (4, -2, "5", 12)]


def test_topic_a_table_types(spark):
    from pyspark.sql import functions as F
    from tidemill.functions import json as js
    from tidemill.sources.topics import decode_objects
    payloads = ['{"id":1,"name":"a","ts":"2024-10-01 00:00:01"}', '{"id":"2","name":3}',
                '{"id":1.5,"ts":"2024-02-30 00:00:00"}', "[1]", '{"id":', None, ""]
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)],
                               "kafka_partition int, msg_offset bigint, payload string")
    v = F.col("_v")
    parsed = decode_objects(df, {"id": js.integer_field(v, "id"), "name": js.string_field(v, "name"),
                                 "ts": js.timestamp_text_field(v, "ts")},
                            ["kafka_partition", "msg_offset"])
    got = sorted((r.msg_offset, r.id, r.name, str(r.ts)) for r in parsed.valid.collect())
    assert got == [(0, 1, "a", "2024-10-01 00:00:01"), (1, None, None, "None"),
                   (2, None, None, "None")]
    assert sorted(r.msg_offset for r in parsed.rejected.collect()) == [3, 4, 5, 6]


def test_values_from_offsets_map(spark, sf01):
    got = q.topic_values_from_offset(spark, sf01, start={0: 100})
    assert got.filter("kafka_partition <> 0 OR msg_offset < 100").count() == 0
    n = duck(sf01).sql("SELECT count(*) FROM topic_messages WHERE topic = 'topic_a' "
                       "AND kafka_partition = 0 AND msg_offset >= 100").fetchall()[0][0]
    assert got.count() == n


def test_count_last_seen_changelog_final_state(spark, sf01):
    changes = q.topic_count_changelog(spark, sf01)
    last = {}
    for r in changes.filter("kind <> '-U'").collect():
        if r.id not in last or r.total_count > last[r.id][0]:
            last[r.id] = (r.total_count, r.last_updated)
    want = {r.id: (r.total_count, r.last_updated) for r in q.topic_count_last_seen(spark, sf01).collect()}
    assert last == want
    assert changes.filter("kind = '-U'").count() == changes.filter("kind = '+U'").count()


def test_warehouse_rows(spark, sf01):
    assert_same(q.topic_to_warehouse(spark, sf01), q.WAREHOUSE_SQL, sf01)


def test_topic_a_table(spark, sf01):
    assert_same(q.topic_a_table(spark, sf01), q.TOPIC_A_TABLE_SQL, sf01)
