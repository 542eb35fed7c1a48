"""Jobs over the production-record change log (``plant_ops.yield_records``).

Each job takes a folder of tables holding ``yield_log.parquet`` and returns a
DataFrame.  The batch results equal the final state that the streaming forms in
``tidemill.streaming.cdc`` write to their upsert tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.aggregates import cumulate_day_windows, daily_totals
from tidemill.operators.changelog import current_images, net_changes, versions
from tidemill.session import table_path
from tidemill.sources import cdc

YIELD_DB, YIELD_TABLE = "plant_ops", "yield_records"
YIELD_FIELDS = ["id", "product_id", "num", "production_date"]


def yield_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of the yield-record change log, all tables of the topic."""
    return cdc.read_envelopes(spark, table_path(folder, "yield_log"), cdc.YIELD_RECORD_DDL)


def yield_records_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.of_table(yield_envelopes(spark, folder), YIELD_DB, YIELD_TABLE)


def current_yield_records(spark: SparkSession, folder: str) -> DataFrame:
    return current_images(yield_records_envelopes(spark, folder), YIELD_FIELDS)


def daily_yield_from_records(records: DataFrame) -> DataFrame:
    """Daily totals per product over current records with a product and a date."""
    totals = daily_totals(records.dropna(subset=["product_id", "production_date"]),
                          ["product_id"], "num", "production_date",
                          date_name="records_date", sum_name="sum_num", count_name="sum_count")
    return totals.select(F.col("product_id").cast("string").alias("product_id"),
                         "records_date", "sum_num",
                         F.col("sum_count").cast("int").alias("sum_count"),
                         F.localtimestamp().alias("update_time"))


def cdc_daily_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Daily production totals per product, as the upsert summary table holds them
    after the whole log is applied."""
    return daily_yield_from_records(current_yield_records(spark, folder))


def cdc_yield_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed changelog rows (+I, -U, +U, -D) with their log position."""
    return cdc.to_changelog(yield_records_envelopes(spark, folder), YIELD_FIELDS)


def cdc_yield_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The current production-record table, keyed by id."""
    return current_yield_records(spark, folder)


def target_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that bring a copy of the snapshot's production records up to date.

    ``tidemill.sinks.jdbc.apply_net_changes`` writes them to a MySQL table.
    """
    return net_changes(yield_records_envelopes(spark, folder), YIELD_FIELDS).select(
        "id", "action", "product_id", "num", "production_date")


def yield_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily production per product as known when the day closed (UTC), and as known now.

    Only whole days matter to what a close has seen, so each record is reduced to its
    last change per log day before its history is put in order.
    """
    log_day = F.floor(F.col("source.ts_ms") / 86_400_000).cast("bigint")
    day = F.to_date("after.production_date")
    closed = F.datediff(day, F.lit("1970-01-01").cast("date"))  # the log day that ends at the close
    records = versions(yield_records_envelopes(spark, folder), log_day).select(
        F.col("after.product_id").alias("product_id"), day.alias("records_date"),
        F.col("after.num").cast("bigint").alias("num"),
        ((F.col("from_time") <= closed) & (F.col("to_time").isNull() | (F.col("to_time") > closed))).alias("reported"),
        F.col("to_time").isNull().alias("current"))
    return (records.filter("(reported OR current) AND product_id IS NOT NULL AND records_date IS NOT NULL")
            .groupBy("product_id", "records_date")
            .agg(F.sum(F.when(F.col("reported"), F.col("num"))).alias("reported_num"),
                 F.count_if("reported").alias("reported_count"),
                 F.sum(F.when(F.col("current"), F.col("num"))).alias("current_num"),
                 F.count_if("current").alias("current_count")))


def cdc_daily_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One-day event-time windows per product, labelled by the window's end date."""
    records = current_yield_records(spark, folder).dropna(
        subset=["product_id", "production_date"])
    totals = daily_totals(records, ["product_id"], "num", "production_date",
                          date_name="statistics_date", sum_name="total_quantity",
                          count_name="inventory_count", date_shift_days=1)
    return totals.select(F.col("product_id").cast("string").alias("product_id"),
                         "statistics_date", "total_quantity",
                         F.col("inventory_count").cast("int").alias("inventory_count"))


def cdc_cumulate_totals(spark: SparkSession, folder: str, step_seconds: int = 5) -> DataFrame:
    """Day-to-date running totals per product in windows growing by ``step_seconds``."""
    records = current_yield_records(spark, folder).dropna(
        subset=["product_id", "production_date"])
    return (cumulate_day_windows(records, "product_id", "num", "production_date",
                                 step_seconds=step_seconds)
            .select("product_id", "window_start", "window_end",
                    F.col("sum_value").alias("sum_num"), F.col("row_count").alias("record_count")))


def cdc_capture_select(spark: SparkSession, folder: str,
                       tables: list[tuple[str, str]] | None = None,
                       mode: str = "initial", start_ms: int | None = None) -> DataFrame:
    """Envelopes of the listed tables under a startup mode (snapshot+log or latest)."""
    return cdc.capture_select(yield_envelopes(spark, folder), tables, mode, start_ms)


def cdc_after_image(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.after_image(yield_envelopes(spark, folder), YIELD_FIELDS)


def cdc_classify(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.classify(yield_envelopes(spark, folder))


def cdc_insert_json(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.insert_json(yield_envelopes(spark, folder))


# Independent formulations in DuckDB SQL over the same tables, used by the tests.
# They replay the log with a ranking window instead of an aggregate.
_CURRENT_YIELD_RECORDS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (msg_offset) * FROM yield_log
  WHERE struct_extract(source, 'db') = 'plant_ops'
    AND struct_extract(source, 'table') = 'yield_records'),
ranked AS (
  SELECT op, after, row_number() OVER (
           PARTITION BY coalesce(after.id, before.id)
           ORDER BY struct_extract(source, 'file') DESC, struct_extract(source, 'pos') DESC,
                    struct_extract(source, 'row') DESC, (op <> 'r') DESC, msg_offset DESC) AS rn
  FROM e)
SELECT after.id AS id, after.product_id AS product_id, after.num AS num,
       after.production_date AS production_date
FROM ranked WHERE rn = 1 AND op <> 'd' AND after IS NOT NULL
"""

DAILY_YIELD_SQL = f"""
SELECT CAST(product_id AS VARCHAR) AS product_id, CAST(production_date AS DATE) AS records_date,
       CAST(sum(num) AS BIGINT) AS sum_num, CAST(count(*) AS INTEGER) AS sum_count,
       CAST(NULL AS TIMESTAMP) AS update_time
FROM ({_CURRENT_YIELD_RECORDS_SQL}) r
WHERE product_id IS NOT NULL AND production_date IS NOT NULL
GROUP BY 1, 2
"""

YIELD_REPLICA_SQL = _CURRENT_YIELD_RECORDS_SQL

DAILY_WINDOW_TOTALS_SQL = f"""
SELECT CAST(product_id AS VARCHAR) AS product_id,
       CAST(CAST(production_date AS DATE) + INTERVAL 1 DAY AS DATE) AS statistics_date,
       CAST(sum(num) AS BIGINT) AS total_quantity, CAST(count(*) AS INTEGER) AS inventory_count
FROM ({_CURRENT_YIELD_RECORDS_SQL}) r
WHERE product_id IS NOT NULL AND production_date IS NOT NULL
GROUP BY 1, 2
"""

CUMULATE_TOTALS_SQL = f"""
WITH r AS (
  SELECT product_id, num, date_trunc('day', production_date) AS d,
         epoch(production_date) - epoch(date_trunc('day', production_date)) AS sec
  FROM ({_CURRENT_YIELD_RECORDS_SQL}) x
  WHERE product_id IS NOT NULL AND production_date IS NOT NULL),
w AS (
  SELECT DISTINCT product_id, d, k
  FROM r, range(CAST(floor(sec / 5) AS BIGINT) + 1, 17281) t(k))
SELECT w.product_id, w.d AS window_start, w.d + to_seconds(5 * w.k) AS window_end,
       CAST(sum(r.num) AS BIGINT) AS sum_num, count(*) AS record_count
FROM w JOIN r ON r.product_id = w.product_id AND r.d = w.d AND r.sec < 5 * w.k
GROUP BY 1, 2, 3
"""

YIELD_CHANGELOG_SQL = """
WITH e AS (
  SELECT DISTINCT ON (msg_offset) * FROM yield_log
  WHERE struct_extract(source, 'db') = 'plant_ops'
    AND struct_extract(source, 'table') = 'yield_records')
SELECT img.id, img.product_id, img.num, img.production_date, kind,
       struct_extract(source, 'file') AS log_file, struct_extract(source, 'pos') AS log_pos,
       struct_extract(source, 'row') AS log_row
FROM (
  SELECT after AS img, '+I' AS kind, source FROM e WHERE op IN ('r', 'c')
  UNION ALL SELECT before, '-U', source FROM e WHERE op = 'u'
  UNION ALL SELECT after, '+U', source FROM e WHERE op = 'u'
  UNION ALL SELECT before, '-D', source FROM e WHERE op = 'd') x
"""

CAPTURE_SELECT_SQL = """
SELECT DISTINCT ON (msg_offset) msg_offset, op, struct_extract(source, 'table') AS source_table,
       coalesce(after.id, before.id) AS id
FROM yield_log
WHERE struct_extract(source, 'db') = 'plant_ops' AND struct_extract(source, 'table') = 'yield_records'
"""

AFTER_IMAGE_SQL = """
SELECT msg_offset, after.id AS id, after.product_id AS product_id, after.num AS num,
       after.production_date AS production_date
FROM yield_log WHERE after IS NOT NULL
"""

CLASSIFY_SQL = """
SELECT msg_offset,
       CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN 'update'
            WHEN after IS NOT NULL THEN 'insert'
            WHEN before IS NOT NULL THEN 'delete' ELSE 'unknown' END AS change_type
FROM yield_log
"""

_APPLIED_SQL = """
SELECT coalesce(after.id, before.id) AS id, op, after, struct_extract(source, 'ts_ms') AS t,
       struct_pack(f := struct_extract(source, 'file'), p := struct_extract(source, 'pos'),
                   r := struct_extract(source, 'row'), s := op <> 'r', o := msg_offset) AS position
FROM (SELECT DISTINCT ON (msg_offset) * FROM yield_log
      WHERE struct_extract(source, 'db') = 'plant_ops' AND struct_extract(source, 'table') = 'yield_records')
WHERE after IS NOT NULL OR before IS NOT NULL"""

TARGET_SYNC_SQL = f"""
WITH c AS ({_APPLIED_SQL}),
now AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1),
old AS (SELECT * FROM c WHERE op = 'r' QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1)
SELECT now.id, CASE WHEN old.after IS NULL THEN 'insert' WHEN now.after IS NULL THEN 'delete'
                    ELSE 'update' END AS action,
       now.after.product_id AS product_id, now.after.num AS num, now.after.production_date AS production_date
FROM now LEFT JOIN old ON now.id IS NOT DISTINCT FROM old.id
WHERE now.after IS DISTINCT FROM old.after"""

# Replays the log once per calendar day that any record carries.
RESTATEMENTS_SQL = f"""
WITH c AS ({_APPLIED_SQL}),
days AS (SELECT DISTINCT id, CAST(after.production_date AS DATE) AS d FROM c WHERE after.production_date IS NOT NULL),
closed AS (SELECT d, after FROM days JOIN c USING (id) WHERE t < epoch_ms(CAST(d + 1 AS TIMESTAMP))
           QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY position DESC) = 1),
now AS (SELECT after FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1),
both_states AS (
  SELECT after.product_id AS p, d, after.num AS num, true AS old FROM closed
  WHERE CAST(after.production_date AS DATE) = d
  UNION ALL SELECT after.product_id, CAST(after.production_date AS DATE), after.num, false FROM now)
SELECT p AS product_id, d AS records_date,
       CAST(sum(num) FILTER (old) AS BIGINT) AS reported_num, count(*) FILTER (old) AS reported_count,
       CAST(sum(num) FILTER (NOT old) AS BIGINT) AS current_num, count(*) FILTER (NOT old) AS current_count
FROM both_states WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY p, d"""
