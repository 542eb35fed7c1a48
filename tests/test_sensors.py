import pytest

from oracle import assert_same, duck
from tidemill.plans import sensors as q

R = f"({q.VALID_READINGS_SQL}) r"

CASES = [
    (q.parse_readings, q.VALID_READINGS_SQL),
    (q.parse_sensor_names, q.VALID_NAMES_SQL),
    (q.project_readings, q.PROJECT_READINGS_SQL),
    (q.filter_readings_above, q.FILTER_ABOVE_SQL),
    (q.filter_sensor, q.FILTER_SENSOR_SQL),
    (q.expand_by_rule, q.EXPAND_BY_RULE_SQL),
    (q.early_firing_totals, q.EARLY_FIRING_SQL),
    (q.running_level, q.RUNNING_LEVEL_SQL),
    (q.running_avg, q.RUNNING_AVG_SQL),
    (q.running_top3, q.RUNNING_TOP3_SQL),
    (q.reading_jump_alerts, q.JUMP_ALERTS_SQL),
    (q.running_histogram, q.RUNNING_HISTOGRAM_SQL),
    (q.tumbling_first, q.TUMBLING_FIRST_SQL),
    (q.tumbling_sum, q.TUMBLING_SUM_SQL),
    (q.sliding_sum, q.SLIDING_SUM_SQL),
    (q.session_sum, q.SESSION_SUM_SQL),
    (q.count_window_sum, q.COUNT_WINDOW_SQL),
    (q.sliding_count_window, q.SLIDING_COUNT_WINDOW_SQL),
    (q.global_window_totals, q.GLOBAL_WINDOW_SQL),
    (q.unkeyed_window_totals, q.UNKEYED_WINDOW_SQL),
    (q.readings_event_time, q.EVENT_TIME_SQL),
    (q.late_data_audit, q.LATE_DATA_SQL),
    (q.sensor_stream_inner_join, q.SENSOR_JOIN_SQL),
    (q.time_weighted_levels, q.TIME_WEIGHTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_job_matches_duckdb(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_state_ttl_histogram_brute_force(spark, sf01):
    rows = duck(sf01).sql(f"SELECT seq, id, ts, vc FROM {R} ORDER BY seq").fetchall()
    history = {}
    expected = {}
    for seq, sid, ts, vc in rows:
        entries = history.setdefault(sid, {})
        for level in [k for k, (_, last) in entries.items() if ts - last >= 86400]:
            del entries[level]
        entries[vc] = (entries.get(vc, (0, 0))[0] + 1, ts)
        expected[seq] = {k: c for k, (c, _) in entries.items()}
    got = {r.seq: r.counts for r in q.state_ttl_histogram(spark, sf01).collect()}
    assert got == expected


def test_approx_distinct_within_bound(spark, sf01):
    exact = dict(duck(sf01).sql(
        f"SELECT CAST(make_timestamp(ts * 1000000) AS DATE), count(DISTINCT id) FROM {R} GROUP BY 1"
    ).fetchall())
    got = {r.reading_date: r.approx_sensors for r in
           q.approx_distinct_sensors_daily(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf01):
    levels = {}
    for sid, vc in duck(sf01).sql(f"SELECT id, vc FROM {R}").fetchall():
        levels.setdefault(sid, []).append(vc)
    for r in q.approx_level_quantiles(spark, sf01).collect():
        vals = sorted(levels[r.id])
        n = len(vals)
        assert r.n == n
        for value, frac in ((r.p50, 0.5), (r.p95, 0.95)):
            lo = sum(v < value for v in vals)
            hi = sum(v <= value for v in vals)
            target = frac * n
            assert value in vals
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def _ttl_brute(rows, ttl):
    state, out = {}, {}
    for seq, key, ts, vc in sorted(rows):
        entries = state.setdefault(key, {})
        for level in [k for k, (_, last) in entries.items() if ts - last >= ttl]:
            del entries[level]
        entries[vc] = (entries.get(vc, (0, 0))[0] + 1, ts)
        out[seq] = {k: c for k, (c, _) in entries.items()}
    return out


def test_ttl_counts_split_match_brute_force(spark):
    import random
    from tidemill.operators.expiring import expiring_value_counts
    rng = random.Random(5)
    rows, t = [], 1_000_000
    for i in range(700):
        t += rng.randint(0, 40)
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b"])
        ts = t - (rng.randint(0, 30) if rng.random() < 0.1 else 0)
        if rng.random() < 0.03:
            # readings far behind, and times in milliseconds or at the ends of the range (made up)
            ts = rng.choice([t - 500, t - 290, t * 1000, 2**63 - 1, -2**63]) if key == "b" else t - 500
        rows.append((i * 10, key, ts, rng.randint(0, 5)))
    rows.append((7001, None, t, 1))
    rows.append((7002, None, t + 1, 1))
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    for span in (64, 512, 1 << 20):
        got = {r.seq: r.counts for r in
               expiring_value_counts(df, "id", "vc", "ts", 300, span=span).collect()}
        assert got == _ttl_brute(rows, 300)
    assert expiring_value_counts(df.limit(0), "id", "vc", "ts", 300).count() == 0


def test_levels_hold_for_a_day_at_most(spark, tmp_path):
    """Made-up lines: a repeated time, times before 1970, a long silence and the largest time."""
    lines = ["a,100,5", "a,100,7", "a,86300,1", "a,86500,3", "a,864000,9", "b,-100,2", "b,50,4", f"c,{2**63 - 1},6", f"d,{-2**63},8", "bad"]
    spark.createDataFrame(list(enumerate(lines)), "seq long, line string").write.parquet(str(tmp_path / "sensor_lines.parquet"))
    rows = {(r.id, r.epoch_day): tuple(r)[2:] for r in q.time_weighted_levels(spark, str(tmp_path)).collect()}
    assert rows["a", 0] == (86300, (86200 * 7 + 100) / 86300, 1, 7)
    assert rows["a", 1] == (86400, (100 + 86300 * 3) / 86400, 1, 3)
    assert rows["a", 2] == (100, 3.0, 3, 3) and rows["a", 10] == (86400, 9.0, 9, 9)
    assert rows["b", -1] == (100, 2.0, 2, 2) and rows["b", 0] == (86400, (50 * 2 + 86350 * 4) / 86400, 2, 4)
    assert sum(n for (sensor, _), (n, *_) in rows.items() if sensor == "c") == 86400
    assert sum(n for (sensor, _), (n, *_) in rows.items() if sensor == "d") == 86400
