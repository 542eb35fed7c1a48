"""Keyed topic sink: JSON key, JSON value (NULL fields written as null), record timestamp.

A delete is a record with a NULL value (a tombstone), so a compacted topic ends
with the latest value per key.  The records go to Kafka when the connector is
on the classpath, or to a folder of parquet files with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def keyed_records(df: DataFrame, key_cols: list[str], value_cols: list[str],
                  ts_col: str | None = None, delete_col: str | None = None) -> DataFrame:
    """``key``, ``value`` and ``timestamp`` columns in the layout a Kafka sink expects."""
    key = F.to_json(F.struct(*key_cols), JSON_OPTIONS)
    value = F.to_json(F.struct(*value_cols), JSON_OPTIONS)
    if delete_col:
        value = F.when(F.col(delete_col), F.lit(None).cast("string")).otherwise(value)
    ts = F.col(ts_col).cast("timestamp") if ts_col else F.current_timestamp()
    return df.select(key.alias("key"), value.alias("value"), ts.alias("timestamp"))


def write_records(records: DataFrame, target: str, servers: str | None = None) -> None:
    """Write keyed records to a Kafka topic (``servers`` given) or append them to a folder."""
    if servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", target).save())
    else:
        records.write.mode("append").parquet(target)


def compacted(records: DataFrame) -> DataFrame:
    """What a compacted topic keeps: the last record per key, tombstones removed."""
    w = Window.partitionBy("key").orderBy(F.col("timestamp").desc(), F.col("_seq").desc())
    return (records.withColumn("_seq", F.monotonically_increasing_id())
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .filter(F.col("value").isNotNull()).drop("_rn", "_seq"))
