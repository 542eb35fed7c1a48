"""Jobs over the production line stream (``id,name,quantity,yyyy-MM-dd HH:mm:ss``).

Names are kept exactly as written, so ``fridge``, ``Fridge`` and ``kettle `` are
different products.  Arrival order is ``seq``; event time is the record time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.time import epoch_seconds_to_ntz, ntz_to_epoch_seconds
from tidemill.operators import running as run
from tidemill.operators import windows as win
from tidemill.operators.aggregates import daily_totals
from tidemill.sources.lines import Parsed, parse_production, read_lines_table


def production_parsed(spark: SparkSession, folder: str, strict: bool = False) -> Parsed:
    return parse_production(read_lines_table(spark, folder, "production_lines"), strict)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid production records ``seq, id, name, quantity, date``."""
    return production_parsed(spark, folder).valid


def parse_production_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed records; ``production_parsed(...).rejected`` holds the quarantine rows."""
    return production_parsed(spark, folder, strict).valid


def production_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(records(spark, folder), ["name"], "quantity", "date",
                        date_name="records_date", sum_name="total_quantity",
                        count_name="record_count")


def production_tumbling_stats(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Per name, record date and window: sum, count and the last-arrived record's id and time."""
    r = records(spark, folder).withColumn("_t", ntz_to_epoch_seconds("date"))
    out = (r.groupBy("name", F.to_date("date").alias("records_date"),
                     win.tumbling_start("_t", size).alias("_ws"))
           .agg(F.sum(F.col("quantity").cast("bigint")).alias("sum_quantity"),
                F.count(F.lit(1)).alias("record_count"),
                F.max_by(F.struct("id", "date"), "seq").alias("_last")))
    return out.select("name", "records_date", epoch_seconds_to_ntz("_ws").alias("window_start"),
                      "sum_quantity", "record_count", F.col("_last.id").alias("last_id"),
                      F.col("_last.date").alias("last_date"))


def production_event_window_sum(spark: SparkSession, folder: str, size: int = 10,
                                delay: int = 5) -> DataFrame:
    """Event-time window totals under a watermark, dated by the window's first accepted record."""
    r = records(spark, folder).withColumn("_t", ntz_to_epoch_seconds("date"))
    r = win.watermark_before(r, F.col("_t"), delay)
    start = win.tumbling_start("_t", size)
    accepted = r.filter(~F.coalesce(start + size <= F.col("watermark_s"), F.lit(False)))
    out = (accepted.groupBy("name", start.alias("_ws"))
           .agg(F.min_by("date", "seq").alias("_first"),
                F.sum(F.col("quantity").cast("bigint")).alias("total")))
    return out.select("name", epoch_seconds_to_ntz("_ws").alias("window_start"),
                      F.to_date("_first").alias("first_date"), "total")


def production_running_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return (run.running_sum(records(spark, folder), "name", "quantity", name="running_quantity")
            .select("seq", "name", "running_quantity"))


def production_offset_window(spark: SparkSession, folder: str, size: int = 86400,
                             offset: int = 5) -> DataFrame:
    """One-day windows starting ``offset`` seconds past midnight."""
    r = records(spark, folder).withColumn("_t", ntz_to_epoch_seconds("date"))
    return win.tumbling(r, ["name"], "_t", size,
                        [F.sum(F.col("quantity").cast("bigint")).alias("sum_quantity"),
                         F.count(F.lit(1)).alias("record_count")], offset=offset)


def production_session_totals(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    """Total quantity per name in runs of records at most ``gap`` seconds apart."""
    r = records(spark, folder).withColumn("_t", ntz_to_epoch_seconds("date"))
    return (win.sessions(r, "name", "_t", "quantity", gap)
            .withColumnsRenamed({"sum_vc": "total_quantity", "n": "record_count"}))


# Independent formulations in DuckDB SQL over the same tables, used by the tests.
VALID_PRODUCTION_SQL = """
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM production_lines)
SELECT seq, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS quantity,
       TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S') AS date
FROM p
WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND strftime(TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[4]
"""

_P = f"({VALID_PRODUCTION_SQL}) p"

DAILY_TOTALS_SQL = f"""
SELECT name, CAST(date AS DATE) AS records_date, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS record_count FROM {_P} GROUP BY 1, 2"""

TUMBLING_STATS_SQL = f"""
SELECT name, CAST(date AS DATE) AS records_date, time_bucket(INTERVAL 5 SECOND, date) AS window_start,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity, count(*) AS record_count,
       arg_max(id, seq) AS last_id, arg_max(date, seq) AS last_date
FROM {_P} GROUP BY 1, 2, 3"""

EVENT_WINDOW_SQL = f"""
WITH w AS (SELECT *, time_bucket(INTERVAL 10 SECOND, date) AS ws,
                  max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 5 SECOND AS wm FROM {_P})
SELECT name, ws AS window_start, CAST(arg_min(date, seq) AS DATE) AS first_date,
       CAST(sum(quantity) AS BIGINT) AS total
FROM w WHERE wm IS NULL OR ws + INTERVAL 10 SECOND > wm GROUP BY 1, 2"""

RUNNING_QUANTITY_SQL = f"""
SELECT seq, name, CAST(sum(quantity) OVER (PARTITION BY name ORDER BY seq) AS BIGINT) AS running_quantity
FROM {_P}"""

OFFSET_WINDOW_SQL = f"""
SELECT name, ws AS window_start, ws + INTERVAL 1 DAY AS window_end,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity, count(*) AS record_count
FROM (SELECT *, CAST(CAST(date - INTERVAL 5 SECOND AS DATE) AS TIMESTAMP) + INTERVAL 5 SECOND AS ws
      FROM {_P}) GROUP BY 1, 2, 3"""

SESSION_TOTALS_SQL = f"""
WITH r AS (SELECT name, date AS t, quantity FROM ({VALID_PRODUCTION_SQL})),
o AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 5 SECOND, true) AS opens FROM r
      WINDOW w AS (PARTITION BY name ORDER BY t)),
s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY t) AS session FROM o)
SELECT name, min(t) AS session_start, max(t) + INTERVAL 5 SECOND AS session_end,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS record_count
FROM s GROUP BY name, session"""
