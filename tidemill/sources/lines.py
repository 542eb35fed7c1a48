"""Line streams: raw text lines decoded into typed records, with a quarantine.

Each input row is ``seq`` (unique arrival position) and ``line``.  A decoder
returns the valid records and, separately, the lines that failed to parse, so a
job can write the rejects to a quarantine table instead of dropping them
silently.  ``strict=True`` instead fails the job on the first bad line, as the
per-record parsers of a hand-written stream job do.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.parse import split_exact, strict_int, strict_long, strict_timestamp_ntz
from tidemill.session import table_path


class Parsed(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _decode(lines: DataFrame, n_fields: int, typed: list[tuple[str, Column]],
            required: list[str], strict: bool, sep: str = ",") -> Parsed:
    staged = lines.select("seq", "line", split_exact("line", sep).alias("_f"))
    cols = [expr.alias(name) for name, expr in typed]
    staged = staged.select("seq", "line", F.size("_f").alias("_n"), *cols)
    ok = F.col("_n") == n_fields
    for name in required:
        ok = ok & F.col(name).isNotNull()
    if strict:
        staged = staged.withColumn(
            "_ok", F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("unparseable line at seq "),
                                       F.col("seq").cast("string")))))
        ok = F.col("_ok")
    valid = staged.filter(ok).select("seq", *[name for name, _ in typed])
    rejected = staged.filter(~ok).select("seq", "line")
    return Parsed(valid, rejected)


def _field(i: int) -> Column:
    return F.col("_f")[i]


def parse_readings(lines: DataFrame, strict: bool = False) -> Parsed:
    """``id,ts,vc`` -> ``seq, id, ts BIGINT, vc INT``; fields are not trimmed."""
    typed = [("id", _field(0)), ("ts", strict_long(_field(1))), ("vc", strict_int(_field(2)))]
    return _decode(lines, 3, typed, ["ts", "vc"], strict)


def parse_sensor_names(lines: DataFrame, strict: bool = False) -> Parsed:
    """``id,name,ts`` -> ``seq, id, ts BIGINT, name`` (note the reordering)."""
    typed = [("id", _field(0)), ("ts", strict_long(_field(2))), ("name", _field(1))]
    return _decode(lines, 3, typed, ["ts"], strict)


def parse_production(lines: DataFrame, strict: bool = False) -> Parsed:
    """``id,name,quantity,yyyy-MM-dd HH:mm:ss`` -> ``seq, id, name, quantity, date``."""
    typed = [("id", strict_int(_field(0))), ("name", _field(1)),
             ("quantity", strict_int(_field(2))), ("date", strict_timestamp_ntz(_field(3)))]
    return _decode(lines, 4, typed, ["id", "quantity", "date"], strict)


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of a file, or of every file under a folder: ``file, line``.

    ``min_partitions`` asks for at least that many input partitions (Spark splits
    large files by ``spark.sql.files.maxPartitionBytes`` on its own).
    """
    df = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"),
                                      F.col("value").alias("line"))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def from_rows(spark: SparkSession, rows: list, schema: str, partitions: int | None = None
              ) -> DataFrame:
    """Distribute an in-memory collection (for small control data and tests)."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df
