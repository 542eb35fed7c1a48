import pytest

from oracle import assert_same
from tidemill.plans import production as q

CASES = [
    (q.parse_production_lines, q.VALID_PRODUCTION_SQL),
    (q.production_daily_totals, q.DAILY_TOTALS_SQL),
    (q.production_tumbling_stats, q.TUMBLING_STATS_SQL),
    (q.production_event_window_sum, q.EVENT_WINDOW_SQL),
    (q.production_running_quantity, q.RUNNING_QUANTITY_SQL),
    (q.production_offset_window, q.OFFSET_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_production_job_matches_duckdb(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_sample_daily_totals(spark):
    # The nine sample records: fridge (冰箱) and air conditioner (空调) on two days.
    lines = ["1501,冰箱,10,2024-10-15 08:00:00", "1502,冰箱,5,2024-10-15 08:00:01",
             "1503,冰箱,2,2024-10-15 08:00:02", "1504,冰箱,2,2024-10-15 08:00:03",
             "1505,冰箱,2,2024-10-15 08:00:04", "1506,空调,2,2024-10-15 08:00:05",
             "1507,空调,2,2024-10-15 08:00:06", "1601,冰箱,10,2024-10-16 08:00:00",
             "1602,冰箱,10,2024-10-16 09:00:00", "", "x,fan,3,2024-11-01 10:00:00",
             "1,a,1,2024-02-30 10:00:00", "1,a,1,2024/10/15 08:00"]
    from tidemill.operators.aggregates import daily_totals
    from tidemill.sources.lines import parse_production
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq bigint, line string")
    parsed = parse_production(df)
    assert parsed.rejected.count() == 4
    got = {(r.name, str(r.records_date)): (r.sum_value, r.row_count) for r in
           daily_totals(parsed.valid, ["name"], "quantity", "date").collect()}
    assert got == {("冰箱", "2024-10-15"): (21, 5), ("空调", "2024-10-15"): (4, 2),
                   ("冰箱", "2024-10-16"): (20, 2)}
