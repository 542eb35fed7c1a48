import os
import tempfile

import pytest

from oracle import assert_same
from tidemill.operators.joins import lookup_join
from tidemill.plans import orders as q
from tidemill.sources import tagged

CASES = [
    (q.tagged_file_scan, q.TAGGED_SCAN_SQL),
    (q.reduce_side_order_join, q.REDUCE_SIDE_JOIN_SQL),
    (q.map_side_order_join, q.MAP_SIDE_JOIN_SQL),
    (q.product_order_totals, q.PRODUCT_TOTALS_SQL),
    (q.append_orders_table, q.APPEND_ORDERS_SQL),
    (q.url_log_routing, q.URL_ROUTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_job_matches_duckdb(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_join_goldens(spark):
    lines = spark.createDataFrame(
        [("order_a.txt", 0, "o1\tp1\t2"), ("order_a.txt", 1, "o2\tp9\t3"),
         ("order_a.txt", 2, "bad line"), ("pd.txt", 0, "p1\told"), ("pd.txt", 1, ""),
         ("pd.txt", 2, "p2\tspare"), ("pd_update.txt", 0, "p1\tnew")],
        "file_name string, line_no bigint, line string")
    orders, products = tagged.orders(lines), tagged.products(lines)
    shuffle = {r.id: r.pd_name for r in
               lookup_join(orders, products, "pd_id", broadcast=False).collect()}
    assert shuffle == {"o1": "new", "o2": None}
    parsed = tagged.scan(lines)
    assert sorted(r.line for r in parsed.rejected.collect()) == ["", "bad line"]


def test_map_side_join_broadcasts(spark, sf01):
    plan = q.map_side_order_join(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_routes_written_sorted(spark, sf001):
    routed = q.url_log_routing(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="tidemill-test-"), "routes")
    q.write_url_routes(routed, out)
    for route in ("matched", "other"):
        want = [r.line for r in routed.filter(f"route = '{route}'").orderBy("pos").collect()]
        files = sorted(f for f in os.listdir(os.path.join(out, f"route={route}"))
                       if f.startswith("part-"))
        got = []
        for name in files:
            with open(os.path.join(out, f"route={route}", name), encoding="utf-8") as fh:
                got.extend(fh.read().split("\n")[:-1])
        assert got == want
