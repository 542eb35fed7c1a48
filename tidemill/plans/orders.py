"""Jobs over order files and product files (``order_lines``, ``product_lines``) and the URL log.

Order lines are facts; product lines form a catalogue that grows with the number
of products, not with the order volume.  The reduce-side join shuffles both
sides on ``pd_id`` (adaptive execution splits the partition of a hot product);
the map-side join ships the catalogue to every worker after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.joins import lookup_join
from tidemill.operators.ranking import ordered_positions
from tidemill.session import table_path
from tidemill.sinks.text import write_lines, write_routed
from tidemill.sources import tagged


def tagged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order and product files read together as one set of files."""
    cols = ["file_name", "line_no", "line"]
    return (spark.read.parquet(table_path(folder, "order_lines")).select(*cols)
            .unionByName(spark.read.parquet(table_path(folder, "product_lines")).select(*cols)))


def tagged_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One tagged table of valid order and product lines; see ``tagged.scan`` for rejects."""
    return tagged.scan(tagged_lines(spark, folder)).valid


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return tagged.orders(spark.read.parquet(table_path(folder, "order_lines"))
                         .select("file_name", "line_no", "line"))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return tagged.products(spark.read.parquet(table_path(folder, "product_lines"))
                           .select("file_name", "line_no", "line"))


def reduce_side_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its product's name (NULL when unknown), joined with a shuffle."""
    joined = lookup_join(_orders(spark, folder), _products(spark, folder), "pd_id", "left",
                         broadcast=False)
    return joined.select("file_name", "line_no", "id", "pd_name", "amount")


def map_side_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its product's name ('' when unknown), catalogue broadcast."""
    joined = lookup_join(_orders(spark, folder), _products(spark, folder), "pd_id", "left",
                         broadcast=True)
    return joined.select("file_name", "line_no", "id",
                         F.coalesce("pd_name", F.lit("")).alias("pd_name"), "amount")


def write_order_join(joined: DataFrame, out_dir: str) -> None:
    """``id<TAB>pd_name<TAB>amount`` lines; a NULL name is written ``null``."""
    write_lines(joined, out_dir, ["id", "pd_name", "amount"], sep="\t")


def product_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and total amount per product id, with the product's current name.

    Orders are aggregated per ``pd_id`` first, so only one row per product meets
    the catalogue in the join.
    """
    totals = (_orders(spark, folder).groupBy("pd_id")
              .agg(F.count(F.lit(1)).alias("order_lines"),
                   F.sum(F.col("amount").cast("bigint")).alias("total_amount")))
    joined = lookup_join(totals, _products(spark, folder), "pd_id", "left")
    return joined.select("pd_id", "pd_name", "order_lines", "total_amount")


def append_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed order lines that ``sinks.jdbc.append_jdbc`` appends in batches."""
    return _orders(spark, folder)


def url_log_routing(spark: SparkSession, folder: str, marker: str = "baidu") -> DataFrame:
    """Lines routed by a case-sensitive marker, each route sorted by UTF-8 bytes with positions."""
    log = spark.read.parquet(table_path(folder, "access_log"))
    routed = log.select("seq", "line", F.when(F.instr("line", marker) > 0, F.lit("matched"))
                        .otherwise(F.lit("other")).alias("route"))
    # Spark orders strings by their UTF-8 bytes; seq splits runs of repeated lines.
    return ordered_positions(routed, "route", ["line", "seq"]).select("route", "pos", "line")


def write_url_routes(routed: DataFrame, out_dir: str) -> None:
    """Each route into its own folder, one line per row, in sorted order."""
    write_routed(routed, out_dir, "route", "line", ["pos"])


# Independent formulations in DuckDB SQL over the same tables, used by the tests.
_ORDERS_SQL = """
SELECT file_name, line_no, f[1] AS id, f[2] AS pd_id, TRY_CAST(f[3] AS INTEGER) AS amount
FROM (SELECT *, string_split(line, chr(9)) AS f FROM order_lines)
WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

_PRODUCTS_SQL = """
SELECT pd_id, arg_max(pd_name, (file_name, line_no)) AS pd_name FROM (
  SELECT file_name, line_no, f[1] AS pd_id, f[2] AS pd_name
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM product_lines) WHERE len(f) = 2)
GROUP BY pd_id
"""

REDUCE_SIDE_JOIN_SQL = f"""
SELECT o.file_name, o.line_no, o.id, p.pd_name, o.amount
FROM ({_ORDERS_SQL}) o LEFT JOIN ({_PRODUCTS_SQL}) p ON o.pd_id = p.pd_id"""

MAP_SIDE_JOIN_SQL = f"""
SELECT o.file_name, o.line_no, o.id, coalesce(p.pd_name, '') AS pd_name, o.amount
FROM ({_ORDERS_SQL}) o LEFT JOIN ({_PRODUCTS_SQL}) p ON o.pd_id = p.pd_id"""

PRODUCT_TOTALS_SQL = f"""
SELECT o.pd_id, p.pd_name, count(*) AS order_lines, CAST(sum(o.amount) AS BIGINT) AS total_amount
FROM ({_ORDERS_SQL}) o LEFT JOIN ({_PRODUCTS_SQL}) p ON o.pd_id = p.pd_id GROUP BY 1, 2"""

APPEND_ORDERS_SQL = _ORDERS_SQL

TAGGED_SCAN_SQL = """
WITH a AS (SELECT file_name, line_no, line FROM order_lines
           UNION ALL SELECT file_name, line_no, line FROM product_lines),
s AS (SELECT *, string_split(line, chr(9)) AS f, contains(file_name, 'order') AS is_order FROM a)
SELECT file_name, line_no, 'order' AS kind, f[1] AS id, f[2] AS pd_id,
       TRY_CAST(f[3] AS INTEGER) AS amount, CAST(NULL AS VARCHAR) AS pd_name
FROM s WHERE is_order AND len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
UNION ALL
SELECT file_name, line_no, 'product', NULL, f[1], NULL, f[2] FROM s WHERE NOT is_order AND len(f) = 2
"""

URL_ROUTING_SQL = """
SELECT route, row_number() OVER (PARTITION BY route ORDER BY CAST(encode(line) AS BLOB)) - 1 AS pos, line
FROM (SELECT line, CASE WHEN contains(line, 'baidu') THEN 'matched' ELSE 'other' END AS route
      FROM access_log)
"""
