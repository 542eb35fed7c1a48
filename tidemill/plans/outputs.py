"""Jobs about outputs and user SQL: fanning a change stream out, and SQL over views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans import cdc_yield, orders, production, sensors, topics
from tidemill.sinks.fanout import as_changes
from tidemill.sinks.jdbc import append_jdbc
from tidemill.sinks.quarantine import write_parsed
from tidemill.sources import tagged
from tidemill.sources.lines import (parse_production, parse_readings, parse_sensor_names,
                                    read_lines_table)

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def fan_out_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """The production-record changelog as ``(is_add, row)`` changes, ready for
    ``sinks.fanout.fan_out`` to print and write under several labels."""
    return as_changes(cdc_yield.cdc_yield_changelog(spark, folder))


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the decoded inputs as temporary views and return their names."""
    views = {
        "yield_records": cdc_yield.current_yield_records(spark, folder),
        "production": production.records(spark, folder),
        "readings": sensors.readings(spark, folder),
        "sensor_names": sensors.parse_sensor_names(spark, folder),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_views(spark: SparkSession, folder: str, sql: str | None = None,
                   sql_file: str | None = None) -> DataFrame:
    """Run a user's SQL, inline or from a file, over the registered views.

    Without either, runs ``sql/product_day_summary.sql``.
    """
    register_views(spark, folder)
    if sql is None:
        path = sql_file or os.path.join(SQL_DIR, "product_day_summary.sql")
        with open(path, encoding="utf-8") as fh:
            sql = fh.read()
    return spark.sql(sql)


def decode_to_tables(spark: SparkSession, folder: str, source: str, valid_path: str,
                     quarantine_path: str, strict: bool = False) -> None:
    """Decode one raw input and write its valid rows and its quarantine table.

    ``source`` is one of ``sensor_lines``, ``sensor_name_lines``,
    ``production_lines``, ``tagged_files`` or ``topic_a``.  With ``strict`` the
    line decoders fail on the first bad line instead.
    """
    decoders = {
        "sensor_lines": lambda: parse_readings(read_lines_table(spark, folder, source), strict),
        "sensor_name_lines": lambda: parse_sensor_names(read_lines_table(spark, folder, source),
                                                        strict),
        "production_lines": lambda: parse_production(read_lines_table(spark, folder, source),
                                                     strict),
        "tagged_files": lambda: tagged.scan(orders.tagged_lines(spark, folder)),
        "topic_a": lambda: topics.topic_a_parsed(spark, folder),
    }
    write_parsed(decoders[source](), valid_path, quarantine_path, f"does not parse as {source}")


def append_orders(spark: SparkSession, folder: str, url: str, table: str,
                  batch_size: int = 1000, properties: dict[str, str] | None = None) -> None:
    """Append the valid order lines to a database table, ``batch_size`` rows per insert."""
    append_jdbc(orders.append_orders_table(spark, folder), url, table, batch_size, properties)
