"""Jobs over the sensor line streams (``sensor_lines``: ``id,ts,vc``; ``sensor_name_lines``:
``id,name,ts``).

Arrival order is ``seq``; event time is ``ts`` in epoch seconds.  Every job
decodes the raw lines itself (bad lines are ignored here; ``parse_readings``
exposes them for a quarantine table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.time import epoch_seconds_to_ntz
from tidemill.operators import running as run
from tidemill.operators import windows as win
from tidemill.operators.expiring import expiring_value_counts
from tidemill.operators.joins import interval_join
from tidemill.operators.scan import DEFAULT_SEQ_SPAN, Scan, prefix_scan
from tidemill.sources.lines import Parsed, parse_readings as decode_readings
from tidemill.sources.lines import parse_sensor_names as decode_names
from tidemill.sources.lines import read_lines_table

DAY_SECONDS = 86400


def readings_parsed(spark: SparkSession, folder: str, strict: bool = False) -> Parsed:
    return decode_readings(read_lines_table(spark, folder, "sensor_lines"), strict)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings ``seq, id, ts, vc``."""
    return readings_parsed(spark, folder).valid


def parse_readings(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed readings; see ``readings_parsed(...).rejected`` for the quarantine rows."""
    return readings_parsed(spark, folder, strict).valid


def parse_sensor_names(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return decode_names(read_lines_table(spark, folder, "sensor_name_lines"), strict).valid


def project_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the id, render the time as text and tag the id with ``A``."""
    return readings(spark, folder).select(
        "seq", "id", F.col("ts").cast("string").alias("ts_text"),
        F.concat(F.col("id"), F.lit("A")).alias("tagged"))


def filter_readings_above(spark: SparkSession, folder: str, limit: int = 1) -> DataFrame:
    return readings(spark, folder).filter(F.col("vc") > limit)


def filter_sensor(spark: SparkSession, folder: str, sensor: str = "ws_0001") -> DataFrame:
    return readings(spark, folder).filter(F.col("id") == sensor)


def expand_by_rule(spark: SparkSession, folder: str, one_id: str = "ws_0001",
                   two_id: str = "ws_000002") -> DataFrame:
    """``one_id`` emits its level; ``two_id`` emits its time then its level; others nothing."""
    r = readings(spark, folder).filter(F.col("id").isin(one_id, two_id))
    values = (F.when(F.col("id") == one_id, F.array(F.col("vc").cast("string")))
              .otherwise(F.array(F.col("ts").cast("string"), F.col("vc").cast("string"))))
    return r.select("seq", F.posexplode(values).alias("pos", "value"))


def running_level(spark: SparkSession, folder: str) -> DataFrame:
    return (run.running_sum(readings(spark, folder), "id", "vc", name="level")
            .select("seq", "id", "level"))


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    return (run.running_mean(readings(spark, folder), "id", "vc")
            .select("seq", "id", F.col("avg").alias("avg_vc"), "n"))


def running_top3(spark: SparkSession, folder: str) -> DataFrame:
    return (run.running_top_k(readings(spark, folder), "id", "vc", k=3, name="top3")
            .select("seq", "id", "top3"))


def reading_jump_alerts(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than ``threshold``."""
    r = run.previous_value(readings(spark, folder), "id", "vc", name="prev_vc")
    return (r.filter(F.abs(F.col("vc").cast("bigint") - F.col("prev_vc")) > threshold)
            .select("seq", "id", "prev_vc", "vc"))


def running_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each distinct level seen so far per sensor, for every reading."""
    r = readings(spark, folder).select("seq", "id", "vc")
    return run.running_value_counts(r, "id", "vc", name="counts").select("seq", "id", "counts")


def state_ttl_histogram(spark: SparkSession, folder: str, ttl_seconds: int = DAY_SECONDS) -> DataFrame:
    """Running per-level counts where an entry expires ``ttl_seconds`` after its last write."""
    r = readings(spark, folder).select("seq", "id", "ts", "vc")
    return (expiring_value_counts(r, "id", "vc", "ts", ttl_seconds)
            .select("seq", "id", "counts"))


def tumbling_first(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """The first reading (smallest seq) per sensor and tumbling window."""
    out = win.tumbling(readings(spark, folder), ["id"], "ts", size,
                       [F.min_by(F.struct("seq", "vc"), "seq").alias("_first")], with_end=False)
    return out.select("id", "window_start", F.col("_first.seq").alias("first_seq"),
                      F.col("_first.vc").alias("vc"))


def tumbling_sum(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    return win.tumbling(readings(spark, folder), ["id"], "ts", size,
                        [F.sum(F.col("vc").cast("bigint")).alias("sum_vc")])


def sliding_sum(spark: SparkSession, folder: str, size: int = 10, slide: int = 2) -> DataFrame:
    return win.sliding_sum_count(readings(spark, folder), ["id"], "ts", "vc", size, slide)


def session_sum(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    return win.sessions(readings(spark, folder), "id", "ts", "vc", gap)


def count_window_sum(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    return (win.count_windows(readings(spark, folder), "id", "vc", size)
            .select("id", "window_index", "first_seq", "last_seq", "sum_vc"))


def sliding_count_window(spark: SparkSession, folder: str, size: int = 5,
                         slide: int = 2) -> DataFrame:
    return win.sliding_count_windows(readings(spark, folder), "id", "vc", size, slide)


def global_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One endless window per sensor: its total level and reading count."""
    return (readings(spark, folder).groupBy("id")
            .agg(F.sum(F.col("vc").cast("bigint")).alias("sum_vc"), F.count(F.lit(1)).alias("n")))


def unkeyed_window_totals(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Totals across all sensors per tumbling window, with the number of distinct sensors."""
    return win.tumbling(readings(spark, folder), [], "ts", size,
                        [F.sum(F.col("vc").cast("bigint")).alias("sum_vc"),
                         F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("sensors")])


def readings_event_time(spark: SparkSession, folder: str, delay: int = 3) -> DataFrame:
    """Event time of each reading and the watermark in force when it arrives."""
    r = win.watermark_before(readings(spark, folder), F.col("ts"), delay)
    event_time = epoch_seconds_to_ntz("ts")
    watermark = epoch_seconds_to_ntz("watermark_s")
    return r.select("seq", "id", "vc", event_time.alias("event_time"),
                    watermark.alias("watermark"),
                    F.coalesce(F.col("ts") < F.col("watermark_s"), F.lit(False)).alias("is_late"))


def late_data_audit(spark: SparkSession, folder: str, size: int = 10, delay: int = 5) -> DataFrame:
    """Window sums that accept late readings until the window closes; counts the dropped ones."""
    r = win.watermark_before(readings(spark, folder), F.col("ts"), delay)
    start = win.tumbling_start("ts", size)
    dropped = F.coalesce(start + size <= F.col("watermark_s"), F.lit(False))
    grouped = (r.withColumn("_dropped", dropped)
               .groupBy("id", start.alias("_ws"))
               .agg(F.sum(F.when(~F.col("_dropped"), F.col("vc").cast("bigint"))).alias("sum_vc"),
                    F.count(F.when(~F.col("_dropped"), 1)).alias("accepted"),
                    F.count(F.when(F.col("_dropped"), 1)).alias("dropped")))
    return grouped.select("id", epoch_seconds_to_ntz("_ws").alias("window_start"),
                          "sum_vc", "accepted", "dropped")


def sensor_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and UTC day, under the name that was in force at each reading.

    Readings of one second are summed first.  Names and readings then go through one
    block-split running maximum over time, which carries the latest name along.
    """
    taken = (readings(spark, folder).groupBy("id", "ts")
             .agg(F.count(F.lit(1)).alias("n"), F.min("vc").alias("low"), F.max("vc").alias("high"),
                  F.sum(F.col("vc").cast("bigint")).alias("total")))
    names = (parse_sensor_names(spark, folder).groupBy("id", "ts")
             .agg(F.max(F.struct("seq", "name")).alias("last"))
             .select("id", "ts", F.struct("ts", F.col("last.name").alias("name")).alias("named")))
    both = taken.unionByName(names, allowMissingColumns=True).withColumn("is_reading", F.col("n").isNotNull())
    known = prefix_scan(both, ["id"], ["ts", "is_reading"], [Scan("known", "max", F.col("named"))],
                        [F.floor(F.col("ts") / DEFAULT_SEQ_SPAN)]).filter("is_reading")
    day = F.expr(f"ts DIV {DAY_SECONDS} - IF(ts % {DAY_SECONDS} < 0, 1, 0)")
    return (known.groupBy("id", day.alias("epoch_day"), F.col("known.name").alias("name"))
            .agg(F.sum("n").alias("readings"), F.min("low").alias("min_vc"), F.max("high").alias("max_vc"),
                 (F.sum("total") / F.sum("n")).alias("avg_vc")))


def time_weighted_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, lowest and highest level per sensor and UTC day, each level weighted by how long it held.

    A level holds until the sensor's next reading, a day at most, so it reaches no further
    than the next day: the next reading is looked up within the day, else it is the first
    of the day after.  A busy sensor is thus spread over its days.
    """
    seconds = F.expr(f"pmod(ts, {DAY_SECONDS})").alias("second")
    day = F.expr(f"ts DIV {DAY_SECONDS} - IF(ts % {DAY_SECONDS} < 0, 1, 0)").alias("day")
    taken = (readings(spark, folder).groupBy("id", day, seconds).agg(F.max_by("vc", "seq").alias("vc")))
    first = taken.groupBy("id", (F.col("day") - 1).alias("day")).agg(
        (F.min("second") + DAY_SECONDS).alias("next_day"))
    later = F.lead("second").over(Window.partitionBy("id", "day").orderBy("second"))
    until = F.least(F.coalesce("later", "next_day"), F.col("second") + DAY_SECONDS)
    held = taken.withColumn("later", later).join(first, ["id", "day"], "left").withColumn("until", until)
    today = F.struct("day", (F.least("until", F.lit(DAY_SECONDS)) - F.col("second")).alias("held"))
    tomorrow = F.struct((F.col("day") + 1).alias("day"), (F.col("until") - DAY_SECONDS).alias("held"))
    return (held.select("id", F.col("vc").cast("bigint").alias("level"), F.inline(F.array(today, tomorrow)))
            .where("held > 0").groupBy("id", F.col("day").alias("epoch_day"))
            .agg(F.sum("held").alias("covered_seconds"),
                 (F.sum(F.col("level") * F.col("held")) / F.sum("held")).alias("avg_vc"),
                 F.min("level").cast("int").alias("min_vc"), F.max("level").cast("int").alias("max_vc")))


def approx_distinct_sensors_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting sensors per UTC day (HyperLogLog++)."""
    r = readings(spark, folder)
    return (r.groupBy(F.to_date(epoch_seconds_to_ntz("ts")).alias("reading_date"))
            .agg(F.approx_count_distinct("id", rsd).alias("approx_sensors")))


def approx_level_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile level per sensor (mergeable sketches)."""
    q = F.percentile_approx("vc", [0.5, 0.95], accuracy)
    return (readings(spark, folder).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def early_firing_totals(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Provisional window totals on every reading, then the final total per window.

    Each reading emits the running total of its (sensor, window) so far
    (``is_final`` false, in arrival order); each window then emits its final
    total once (``seq`` NULL).  The stream form fires the same totals on a
    processing-time trigger in update mode (``tidemill.streaming.windows``).
    """
    r = readings(spark, folder).withColumn("_ws", win.tumbling_start("ts", size))
    provisional = run.prefix_scan(r, ["id", "_ws"], ["seq"],
                                  [run.Scan("total", "sum", F.col("vc").cast("bigint"))],
                                  [run.seq_block("seq")])
    final = r.groupBy("id", "_ws").agg(F.sum(F.col("vc").cast("bigint")).alias("total"))
    return (provisional.select("id", "_ws", "seq", "total", F.lit(False).alias("is_final"))
            .unionByName(final.select("id", "_ws", F.lit(None).cast("bigint").alias("seq"), "total",
                                      F.lit(True).alias("is_final")))
            .select("id", epoch_seconds_to_ntz("_ws").alias("window_start"), "seq", "total",
                    "is_final"))


def sensor_stream_inner_join(spark: SparkSession, folder: str, within: int = 10) -> DataFrame:
    """Readings paired with name records of the same sensor at most ``within`` seconds apart."""
    r = readings(spark, folder).select(F.col("seq").alias("reading_seq"), "id", "ts", "vc")
    n = parse_sensor_names(spark, folder).select(F.col("seq").alias("name_seq"),
                                                 F.col("id").alias("_nid"),
                                                 F.col("ts").alias("_nts"), "name")
    pairs = interval_join(r, n, "id", "_nid", "ts", "_nts", within)
    return pairs.select("reading_seq", "name_seq", "id", "vc", "name")


# Independent formulations in DuckDB SQL over the same tables, used by the tests.
VALID_READINGS_SQL = """
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM sensor_lines)
SELECT seq, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc
FROM p
WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

VALID_NAMES_SQL = """
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM sensor_name_lines)
SELECT seq, f[1] AS id, TRY_CAST(f[3] AS BIGINT) AS ts, f[2] AS name
FROM p WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

_R = f"({VALID_READINGS_SQL}) r"

PROJECT_READINGS_SQL = f"SELECT seq, id, CAST(ts AS VARCHAR) AS ts_text, id || 'A' AS tagged FROM {_R}"

RUNNING_LEVEL_SQL = f"""
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq) AS BIGINT) AS level FROM {_R}"""

RUNNING_AVG_SQL = f"""
SELECT seq, id, avg(vc) OVER (PARTITION BY id ORDER BY seq) AS avg_vc,
       count(*) OVER (PARTITION BY id ORDER BY seq) AS n FROM {_R}"""

RUNNING_TOP3_SQL = f"""
SELECT seq, id, list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top3 FROM {_R}"""

JUMP_ALERTS_SQL = f"""
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM {_R})
WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10"""

RUNNING_HISTOGRAM_SQL = f"""
WITH r AS {VALID_READINGS_SQL.join(['(', ')'])},
c AS (SELECT a.seq, a.id, b.vc, count(*) AS n FROM r a JOIN r b ON a.id = b.id AND b.seq <= a.seq
      GROUP BY a.seq, a.id, b.vc)
SELECT seq, id, map_from_entries(list((vc, n))) AS counts FROM c GROUP BY seq, id"""

TUMBLING_FIRST_SQL = f"""
SELECT id, make_timestamp((ts - (ts % 10 + 10) % 10) * 1000000) AS window_start,
       arg_min(seq, seq) AS first_seq, arg_min(vc, seq) AS vc
FROM {_R} GROUP BY 1, 2"""

TUMBLING_SUM_SQL = f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM {_R}) GROUP BY id, ws"""

SLIDING_SUM_SQL = f"""
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc, count(*) AS n
FROM (SELECT id, vc, unnest(range(ts - ((ts % 2) + 2) % 2 - 8, ts - ((ts % 2) + 2) % 2 + 1, 2)) AS s
      FROM {_R}) GROUP BY id, s"""

SESSION_SUM_SQL = f"""
WITH o AS (SELECT id, ts, vc, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5
                                   THEN 0 ELSE 1 END AS brk FROM {_R}),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 5) * 1000000) AS session_end, CAST(sum(vc) AS BIGINT) AS sum_vc,
       count(*) AS n
FROM g GROUP BY id, sid"""

COUNT_WINDOW_SQL = f"""
SELECT id, window_index, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS window_index FROM {_R})
GROUP BY id, window_index HAVING count(*) = 5"""

SLIDING_COUNT_WINDOW_SQL = f"""
SELECT id, seq, sum_vc, n FROM (
  SELECT id, seq, row_number() OVER w AS k,
         CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc,
         CAST(count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) AS n
  FROM {_R} WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE k % 2 = 0"""

GLOBAL_WINDOW_SQL = f"SELECT id, CAST(sum(vc) AS BIGINT) AS sum_vc, count(*) AS n FROM {_R} GROUP BY id"

UNKEYED_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc, count(*) AS n, count(DISTINCT id) AS sensors
FROM (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM {_R}) GROUP BY ws"""

EVENT_TIME_SQL = f"""
SELECT seq, id, vc, make_timestamp(ts * 1000000) AS event_time,
       make_timestamp((wm) * 1000000) AS watermark, coalesce(ts < wm, false) AS is_late
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
      FROM {_R})"""

LATE_DATA_SQL = f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       CAST(sum(vc) FILTER (WHERE NOT dropped) AS BIGINT) AS sum_vc,
       count(*) FILTER (WHERE NOT dropped) AS accepted, count(*) FILTER (WHERE dropped) AS dropped
FROM (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws,
             coalesce(ts - ((ts % 10) + 10) % 10 + 10 <= max(ts) OVER (ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5, false) AS dropped
      FROM {_R}) GROUP BY id, ws"""

SENSOR_JOIN_SQL = f"""
SELECT r.seq AS reading_seq, n.seq AS name_seq, r.id, r.vc, n.name
FROM {_R} JOIN ({VALID_NAMES_SQL}) n ON r.id = n.id AND abs(r.ts - n.ts) <= 10"""

FILTER_ABOVE_SQL = f"SELECT seq, id, ts, vc FROM {_R} WHERE vc > 1"

FILTER_SENSOR_SQL = f"SELECT seq, id, ts, vc FROM {_R} WHERE id = 'ws_0001'"

EXPAND_BY_RULE_SQL = f"""
SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM {_R} WHERE id = 'ws_0001'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM {_R} WHERE id = 'ws_000002'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM {_R} WHERE id = 'ws_000002'"""

EARLY_FIRING_SQL = f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, seq,
       CAST(sum(vc) OVER (PARTITION BY id, ws ORDER BY seq) AS BIGINT) AS total, false AS is_final
FROM (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM {_R})
UNION ALL
SELECT id, make_timestamp(ws * 1000000), NULL, CAST(sum(vc) AS BIGINT), true
FROM (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM {_R}) GROUP BY id, ws"""

DAILY_REPORT_SQL = f"""
WITH n AS (SELECT id, ts, arg_max(name, seq) AS name FROM ({VALID_NAMES_SQL}) GROUP BY id, ts)
SELECT r.id, CAST(floor(r.ts / 86400) AS BIGINT) AS epoch_day, n.name, count(*) AS readings,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM ({VALID_READINGS_SQL}) r ASOF LEFT JOIN n ON r.id = n.id AND r.ts >= n.ts
GROUP BY ALL"""

TIME_WEIGHTED_SQL = f"""
WITH last AS (SELECT id, CAST(ts AS HUGEINT) AS ts, arg_max(vc, seq) AS vc FROM {_R} GROUP BY ALL),
held AS (SELECT id, vc, ts, least(ts + 86400, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), ts + 86400)) AS until
         FROM last),
days AS (SELECT id, vc, ts, until, (ts - ((ts % 86400) + 86400) % 86400) // 86400 + d AS epoch_day
         FROM held, range(2) r(d)),
parts AS (SELECT id, vc, epoch_day, least(until, epoch_day * 86400 + 86400) - greatest(ts, epoch_day * 86400) AS n FROM days)
SELECT id, CAST(epoch_day AS BIGINT) AS epoch_day, CAST(sum(n) AS BIGINT) AS covered_seconds,
       CAST(sum(vc * n) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS avg_vc, min(vc) AS min_vc, max(vc) AS max_vc
FROM parts WHERE n > 0 GROUP BY id, epoch_day"""
