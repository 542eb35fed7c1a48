import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.operators.changelog import current_images
from tidemill.operators.scan import Scan, prefix_scan
from tidemill.plans.cdc_yield import daily_yield_from_records
from tidemill.sources.cdc import envelope_schema, YIELD_RECORD_DDL

FIELDS = ["id", "product_id", "num", "production_date"]
BASE = dt.datetime(2024, 10, 1)

change = st.tuples(st.integers(1, 6), st.sampled_from("cud"), st.one_of(st.none(), st.integers(1, 3)),
                   st.one_of(st.none(), st.integers(-5, 50)), st.integers(0, 3))


def _envelopes(ops, seed):
    """Build a consistent change log (made up for the test) from random operations."""
    live, rows, pos, offset = {}, [], 4, 0
    for key, op, product, num, day in ops:
        image = {"id": key, "product_id": product, "num": num,
                 "production_date": BASE + dt.timedelta(days=day, seconds=key)}
        if key not in live and op != "c":
            op = "c"
        if key in live and op == "c":
            op = "u"
        before = live.get(key)
        after = None if op == "d" else image
        pos += 7
        source = {"db": "plant_ops", "table": "yield_records", "file": "binlog.000001", "pos": pos,
                  "row": 0, "ts_ms": pos * 1000, "snapshot": False}
        rows.append((offset, before, after, source, op, pos * 1000))
        offset += 1
        if op == "d":
            live.pop(key)
        else:
            live[key] = image
    rng = random.Random(seed)
    delivered = rows + [r for r in rows if rng.random() < 0.3]
    rng.shuffle(delivered)
    return delivered, live


@settings(max_examples=12, deadline=None)
@given(st.lists(change, min_size=1, max_size=25), st.integers(0, 1000))
def test_replay_equals_final_table(spark, ops, seed):
    delivered, live = _envelopes(ops, seed)
    env = spark.createDataFrame(delivered, envelope_schema(YIELD_RECORD_DDL))
    got = {r.id: tuple(r) for r in current_images(env, FIELDS).collect()}
    assert got == {k: tuple(v[f] for f in FIELDS) for k, v in live.items()}
    totals = {}
    for img in live.values():
        if img["product_id"] is None:
            continue
        k = (str(img["product_id"]), img["production_date"].date())
        s, c = totals.get(k, (None, 0))
        if img["num"] is not None:
            s = (s or 0) + img["num"]
        totals[k] = (s, c + 1)
    daily = daily_yield_from_records(current_images(env, FIELDS)).collect()
    assert {(r.product_id, r.records_date): (r.sum_num, r.sum_count) for r in daily} == totals


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-9, 9)),
                min_size=1, max_size=80), st.integers(1, 16))
def test_prefix_scan_matches_brute_force(spark, rows, span):
    data = [(i * 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k string, v int")
    out = prefix_scan(df, ["k"], ["seq"],
                      [Scan("s", "sum", F.col("v").cast("bigint")), Scan("n", "count", F.lit(1)),
                       Scan("mx", "max", F.col("v"), exclusive=True)],
                      [F.floor(F.col("seq") / span)])
    got = {r.seq: (r.s, r.n, r.mx) for r in out.collect()}
    acc = {}
    for seq, k, v in data:
        s, n, mx = acc.get(k, (0, 0, None))
        assert got[seq] == (s + v, n + 1, mx)
        acc[k] = (s + v, n + 1, v if mx is None else max(mx, v))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "x"]), st.integers(0, 120)), max_size=40),
       st.lists(st.tuples(st.sampled_from(["hot", "x", "y"]), st.integers(0, 120)), max_size=40),
       st.integers(1, 15))
def test_interval_join_matches_all_pairs_within(spark, left, right, within):
    from tidemill.operators.joins import interval_join
    l_rows = [(i, k, t) for i, (k, t) in enumerate(left)]
    r_rows = [(i, k, t) for i, (k, t) in enumerate(right)]
    ldf = spark.createDataFrame(l_rows, "li int, k string, lt bigint")
    rdf = spark.createDataFrame(r_rows, "ri int, rk string, rt bigint")
    got = sorted((r.li, r.ri) for r in interval_join(ldf, rdf, "k", "rk", "lt", "rt", within)
                 .select("li", "ri").collect())
    want = sorted((li, ri) for li, lk, lt in l_rows for ri, rk, rt in r_rows
                  if lk == rk and abs(lt - rt) <= within)
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["", "x", "xy", "é", "z"])),
                min_size=1, max_size=60), st.integers(1, 7))
def test_ordered_positions_are_dense_and_sorted(spark, rows, parts):
    from tidemill.operators.ranking import ordered_positions
    data = [(i, g, s) for i, (g, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, g string, s string")
    out = ordered_positions(df, "g", ["s", "seq"], partitions=parts).collect()
    for g in ("a", "b"):
        mine = sorted((r.pos, r.s.encode("utf-8"), r.seq) for r in out if r.g == g)
        assert [p for p, _, _ in mine] == list(range(len(mine)))
        assert [(b, q) for _, b, q in mine] == sorted((s.encode("utf-8"), q)
                                                      for q, gg, s in data if gg == g)
