"""Reports on raw text as it arrives: the quality of each line feed, and traffic in the URL log.

Repeated lines are counted up first, so that each different line is judged once and a very
common one does not gather in a single task.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.parse import split_exact, strict_int, strict_long, strict_timestamp_ntz
from tidemill.session import table_path

BLANK = r"^[ \t]*\z"
# Per feed: the separator, and the parser of each field (None: any text).
FEEDS = {
    "sensor_lines": (",", [None, strict_long, strict_int]),
    "sensor_name_lines": (",", [None, None, strict_long]),
    "production_lines": (",", [strict_int, None, strict_int, strict_timestamp_ntz]),
    "order_lines": ("\t", [None, None, strict_int]),
    "product_lines": ("\t", [None, None]),
}


def verdict(line: str, separator: str, parsers: list) -> Column:
    """``blank``, ``shape`` (not as many fields), ``value`` (a field is not of its type) or ``valid``."""
    fields = split_exact(line, separator)
    typed = [parse(fields[i]).isNotNull() for i, parse in enumerate(parsers) if parse]
    return (F.when(F.col(line).rlike(BLANK), "blank").when(F.size(fields) != len(parsers), "shape")
            .when(reduce(Column.__and__, typed, F.lit(True)), "valid").otherwise("value"))


def feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and different lines per feed and verdict."""
    def judged(feed: str, separator: str, parsers: list) -> DataFrame:
        lines = spark.read.parquet(table_path(folder, feed)).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        return lines.select(F.lit(feed).alias("feed"), verdict("line", separator, parsers).alias("verdict"), "n")

    return (reduce(DataFrame.unionByName, [judged(feed, *layout) for feed, layout in FEEDS.items()])
            .groupBy("feed", "verdict").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")))


def site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and different URLs per page, per host (``path`` NULL) and in all (both NULL)."""
    lines = (spark.read.parquet(table_path(folder, "access_log")).where(~F.col("line").rlike(BLANK))
             .groupBy("line").agg(F.count(F.lit(1)).alias("n")))
    address = F.regexp_replace("line", r"^(?i:https?://)", "")
    parts = lines.select("n", F.regexp_extract(address, r"^([^/?#]*)([^?#]*)", 1).alias("host"),
                         F.regexp_extract(address, r"^([^/?#]*)([^?#]*)", 2).alias("path"))
    pages = parts.select("n", F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
                         F.when(F.col("path") == "", "/").otherwise(F.col("path")).alias("path"))
    # a line has one page, so that different lines add up from pages to hosts
    page_totals = pages.groupBy("host", "path").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("urls"))
    return page_totals.rollup("host", "path").agg(F.sum("requests").alias("requests"), F.sum("urls").alias("urls"))


_BLANK_SQL = "regexp_full_match(line, '[ \\t]*')"
_INT, _LONG = ("(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS %s) IS NOT NULL)" % t for t in ("INTEGER", "BIGINT"))
_TIME = ("(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND "
         "coalesce(strftime(TRY_STRPTIME({0}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {0}, false))")
FEED_QUALITY_SQL = "SELECT feed, verdict, count(*) AS lines, count(DISTINCT line) AS distinct_lines FROM (" + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, line, CASE WHEN {_BLANK_SQL} THEN 'blank' WHEN len(f) <> {size} THEN 'shape'
        WHEN {valid} THEN 'valid' ELSE 'value' END AS verdict
        FROM (SELECT line, string_split(line, {separator}) AS f FROM {feed})"""
    for feed, separator, size, valid in (
        ("sensor_lines", "','", 3, f"{_LONG.format('f[2]')} AND {_INT.format('f[3]')}"),
        ("sensor_name_lines", "','", 3, _LONG.format("f[3]")),
        ("production_lines", "','", 4, f"{_INT.format('f[1]')} AND {_INT.format('f[3]')} AND {_TIME.format('f[4]')}"),
        ("order_lines", "chr(9)", 3, _INT.format("f[3]")),
        ("product_lines", "chr(9)", 2, "true"))) + ") GROUP BY feed, verdict"

SITE_TRAFFIC_SQL = f"""
WITH a AS (SELECT line, regexp_replace(line, '^https?://', '', 'i') AS rest FROM access_log WHERE NOT {_BLANK_SQL}),
h AS (SELECT line, rest, regexp_extract(rest, '^[^/?#]*') AS host FROM a),
p AS (SELECT line, translate(host, '{ascii_uppercase}', '{ascii_lowercase}') AS host,
             coalesce(nullif(regexp_extract(substr(rest, length(host) + 1), '^[^?#]*'), ''), '/') AS path FROM h)
SELECT host, path, count(*) AS requests, count(DISTINCT line) AS urls FROM p GROUP BY ROLLUP (host, path) HAVING count(*) > 0"""
