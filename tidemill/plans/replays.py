"""Jobs that read landed change logs as streams until nothing is left, and return their target.

Targets and stream checkpoints go to a new folder in the session's shared folder.  To keep
a target current instead, start the same streams with folders of your own and
``available_now=False``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.outputs import SQL_DIR
from tidemill.plans.production import VALID_PRODUCTION_SQL
from tidemill.plans.sensors import VALID_READINGS_SQL
from tidemill.session import DEFAULT_CONF, run_folder, table_path
from tidemill.streaming import cdc, corrections, headcount, outages, ranking, sensor_windows, sql as topic_sql, staff

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _log(folder: str, name: str) -> str:
    """A table's path as a pattern: a stream takes a single file only from a pattern."""
    return table_path(folder, name) + "*"


def yield_day_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Day-to-date production per product at every 5-second step that holds a record."""
    place = run_folder(spark, "day-to-date")
    cdc.start_step_totals(spark, _log(folder, "yield_log"), f"{place}/steps",
                          f"{place}/checkpoint").awaitTermination()
    return cdc.read_day_to_date(spark, f"{place}/steps")


def staff_with_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with their department label, kept current from both logs."""
    place = run_folder(spark, "staff")
    staff.start_staff_jobs(spark, _log(folder, "staff_log"), _log(folder, "dept_log"),
                           f"{place}/tables", f"{place}/checkpoint").awaitTermination()
    return staff.read_target(spark, f"{place}/tables", "sys_emp_dept")


def sensor_windows_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's sessions and count windows, kept together by one stream of its lines."""
    place = run_folder(spark, "sensor-windows")
    sensor_windows.start_sensor_windows(spark, _log(folder, "sensor_lines"), f"{place}/windows",
                                        f"{place}/checkpoint").awaitTermination()
    return sensor_windows.read_sensor_windows(spark, f"{place}/windows")


def headcount_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the headcount per department code, as an upsert changelog."""
    place = run_folder(spark, "headcount")
    headcount.start_headcount_changes(spark, _log(folder, "staff_log"), _log(folder, "dept_log"), f"{place}/table",
                                      f"{place}/checkpoint").awaitTermination()
    return headcount.read_headcount_changes(spark, f"{place}/table")


def hourly_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly production per name: totals as the hours close, corrections, and what came too late."""
    place = run_folder(spark, "hourly-production")
    corrections.start_corrected_totals(spark, _log(folder, "production_lines"), f"{place}/totals",
                                       f"{place}/checkpoint").awaitTermination()
    return corrections.read_corrected_totals(spark, f"{place}/totals")


def topic_report(spark: SparkSession, folder: str, sql: str | None = None, aggregates: bool = True) -> DataFrame:
    """The result of SQL text over the topics, read as streams; by default ``sql/user_ages.sql``."""
    if sql is None:
        with open(os.path.join(SQL_DIR, "user_ages.sql"), encoding="utf-8") as text:
            sql = text.read()
    place = run_folder(spark, "topic-sql")
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    topic_sql.register_topic_views(topic_sql.message_stream(spark, _log(folder, "topic_messages")))
    topic_sql.start_sql(spark, sql, f"{place}/result", f"{place}/checkpoint", aggregates).awaitTermination()
    return topic_sql.read_sql_result(spark, sql, f"{place}/result", aggregates)


def daily_top_products(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each day's ``k`` most produced products after the snapshot and the whole change log."""
    place = run_folder(spark, "daily-top")
    log = _log(folder, "yield_log")
    ranking.start_daily_top(spark, log, log, f"{place}/tables", f"{place}/checkpoint", k).awaitTermination()
    return ranking.read_daily_top(spark, f"{place}/tables")


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of a sensor that last longer than a day, those still going on included."""
    place = run_folder(spark, "outages")
    outages.start_sensor_days(spark, _log(folder, "sensor_lines"), f"{place}/days", f"{place}/checkpoint").awaitTermination()
    return outages.read_outages(spark, f"{place}/days")


DAY_TO_DATE_SQL = """
WITH e AS (SELECT DISTINCT ON (msg_offset) * FROM yield_log WHERE struct_extract(source, 'db') = 'plant_ops'
             AND struct_extract(source, 'table') = 'yield_records' AND (after IS NOT NULL OR before IS NOT NULL)),
now AS (SELECT after FROM e QUALIFY row_number() OVER (
          PARTITION BY coalesce(after.id, before.id)
          ORDER BY struct_extract(source, 'file') DESC, struct_extract(source, 'pos') DESC,
                   struct_extract(source, 'row') DESC, (op <> 'r') DESC, msg_offset DESC) = 1),
r AS (SELECT after.product_id AS product_id, after.num AS num, after.production_date AS t,
             time_bucket(INTERVAL 5 SECOND, after.production_date) + INTERVAL 5 SECOND AS step_end
      FROM now WHERE after.product_id IS NOT NULL AND after.production_date IS NOT NULL),
s AS (SELECT product_id, CAST(date_trunc('day', t) AS TIMESTAMP) AS window_start, step_end AS window_end,
             sum(num) AS num, count(*) AS n FROM r GROUP BY ALL)
SELECT product_id, window_start, window_end, CAST(sum(num) OVER w AS BIGINT) AS sum_num,
       CAST(sum(n) OVER w AS BIGINT) AS record_count
FROM s WINDOW w AS (PARTITION BY product_id, window_start ORDER BY window_end)"""


SENSOR_WINDOWS_SQL = """
WITH f AS (SELECT seq, string_split(line, ',') AS f FROM sensor_lines),
r AS (SELECT seq, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc FROM f
      WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')),
v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
             CAST(ts AS HUGEINT) - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS gap
      FROM r WHERE ts IS NOT NULL AND vc IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap <= 5 THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY ts, seq) AS number FROM v),
w AS (SELECT id, 'session' AS kind, number, seq, ts, vc FROM s
      UNION ALL SELECT id, 'count', (k - 1) // 5, seq, ts, vc FROM v
      UNION ALL SELECT a.id, 'sliding_count', a.k, b.seq, b.ts, b.vc
                FROM v a JOIN v b ON a.id = b.id AND b.k BETWEEN a.k - 4 AND a.k WHERE a.k % 2 = 0)
SELECT id, kind, max(seq) AS last_seq, min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(vc) AS BIGINT) AS sum_vc,
       count(*) AS n
FROM w GROUP BY id, kind, number HAVING kind <> 'count' OR count(*) = 5"""


HEADCOUNT_CHANGES_SQL = """
WITH c AS (
  SELECT 'emp' AS log, coalesce(after.id, before.id) AS id, struct_extract(source, 'ts_ms') AS t, source, op, msg_offset,
         after IS NOT NULL AS live, after.dept_code AS code, NULL AS name
  FROM staff_log WHERE struct_extract(source, 'db') = 'hr_core' AND struct_extract(source, 'table') = 'emp'
    AND (after IS NOT NULL OR before IS NOT NULL)
  UNION ALL
  SELECT 'dept', coalesce(after.id, before.id), struct_extract(source, 'ts_ms'), source, op, msg_offset,
         after IS NOT NULL, after.dept_code, after.dept_name
  FROM dept_log WHERE struct_extract(source, 'db') = 'hr_core' AND struct_extract(source, 'table') = 'dept'
    AND (after IS NOT NULL OR before IS NOT NULL)),
k AS (SELECT *, row_number() OVER (PARTITION BY log, id ORDER BY struct_extract(source, 'file'), struct_extract(source, 'pos'),
                                   struct_extract(source, 'row'), op <> 'r', msg_offset) AS k FROM c WHERE t IS NOT NULL),
v AS (SELECT log, id, t, live, code, name, k FROM k QUALIFY k = max(k) OVER (PARTITION BY log, id ORDER BY t)
        AND k = max(k) OVER (PARTITION BY log, id, t)),
p AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY log, id ORDER BY t), 9000000000000000) AS e FROM v),
q AS (SELECT * FROM p WHERE live AND code IS NOT NULL),
times AS (SELECT DISTINCT code, unnest([t, e]) AS t FROM q),
heads AS (SELECT x.code, x.t, count(q.id IS NULL OR TRUE) FILTER (WHERE q.log = 'emp') AS n,
                 string_agg(DISTINCT q.name, ',' ORDER BY q.name) FILTER (WHERE q.log = 'dept') AS names
          FROM times x LEFT JOIN q ON q.code = x.code AND q.t <= x.t AND x.t < q.e GROUP BY ALL),
d AS (SELECT *, lag(n, 1, 0) OVER w AS n0, lag(names) OVER w AS names0 FROM heads WINDOW w AS (PARTITION BY code ORDER BY t))
SELECT code AS dept_code, t AS ts_ms, CASE WHEN n0 = 0 THEN '+I' WHEN n = 0 THEN '-D' ELSE '+U' END AS kind,
       CASE WHEN n > 0 THEN n END AS headcount, CASE WHEN n > 0 THEN names END AS dept_names
FROM d WHERE t < 9000000000000000 AND (n0 > 0 OR n > 0)
  AND (n0 <> n OR (n > 0 AND names IS DISTINCT FROM names0))"""


HOURLY_CORRECTIONS_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', date) AS ws, max(date) OVER (
             ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm
           FROM ({VALID_PRODUCTION_SQL})),
s AS (SELECT *, CASE WHEN wm IS NULL OR ws + INTERVAL 1 HOUR > wm THEN 'total'
                     WHEN ws + INTERVAL 70 MINUTE > wm THEN 'correction' ELSE 'rejected' END AS kind FROM r),
c AS (SELECT seq, kind, name, ws, sum(quantity) OVER w AS quantity, count(*) OVER w AS records
      FROM s WHERE kind <> 'rejected' WINDOW w AS (PARTITION BY name, ws ORDER BY seq))
SELECT max(seq) AS seq, kind, name, CAST(ws AS TIMESTAMP) AS window_start, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS records FROM s WHERE kind = 'total' GROUP BY kind, name, ws
UNION ALL SELECT seq, kind, name, CAST(ws AS TIMESTAMP), CAST(quantity AS BIGINT), records FROM c WHERE kind = 'correction'
UNION ALL SELECT seq, kind, name, CAST(ws AS TIMESTAMP), quantity, 1 FROM s WHERE kind = 'rejected'"""


DAILY_TOP_SQL = """
WITH now AS (SELECT after FROM yield_log WHERE struct_extract(source, 'db') = 'plant_ops'
               AND struct_extract(source, 'table') = 'yield_records' AND (after IS NOT NULL OR before IS NOT NULL)
             QUALIFY row_number() OVER (PARTITION BY coalesce(after.id, before.id)
               ORDER BY struct_extract(source, 'file') DESC, struct_extract(source, 'pos') DESC,
                        struct_extract(source, 'row') DESC, (op <> 'r') DESC, msg_offset DESC) = 1),
s AS (SELECT CAST(after.production_date AS DATE) AS records_date, after.product_id AS product_id, sum(after.num) AS sum_num
      FROM now WHERE after.product_id IS NOT NULL AND after.num IS NOT NULL AND after.production_date IS NOT NULL GROUP BY ALL)
SELECT records_date, CAST(row_number() OVER (PARTITION BY records_date ORDER BY sum_num DESC, product_id) AS INTEGER) AS rank,
       product_id, CAST(sum_num AS BIGINT) AS sum_num FROM s QUALIFY rank <= 3"""


OUTAGES_SQL = f"""
WITH d AS (SELECT id, ts, arg_max(vc, seq) AS last_vc FROM ({VALID_READINGS_SQL}) GROUP BY id, ts),
n AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts, max(ts) OVER () AS newest FROM d)
SELECT id, ts AS last_ts, next_ts, last_vc FROM n WHERE CAST(coalesce(next_ts, newest) AS HUGEINT) - ts > 86400"""
