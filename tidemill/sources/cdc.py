"""Change-data-capture envelopes: schemas, table selection, startup modes and decoding.

An envelope carries ``before`` and ``after`` row images, a ``source`` struct that
names the origin table and the log position ``(file, pos, row)``, an ``op`` code
(r snapshot read, c insert, u update, d delete) and the producer time ``ts_ms``.
A topic may carry envelopes of several tables and may deliver one twice; a
redelivery repeats ``msg_offset`` with identical content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_DDL = ("struct<db:string,table:string,file:string,pos:bigint,row:int,"
              "ts_ms:bigint,snapshot:boolean>")

# Row images of the captured tables.
YIELD_RECORD_DDL = "struct<id:bigint,product_id:int,num:int,production_date:timestamp_ntz>"
EMPLOYEE_DDL = "struct<id:bigint,emp_code:int,emp_name:string,dept_code:int>"
DEPARTMENT_DDL = "struct<id:bigint,dept_code:int,dept_name:string>"

# Change kinds of a changelog row and their weights.
INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"


def envelope_schema(row_ddl: str) -> StructType:
    """Declared schema of an envelope whose images have the shape ``row_ddl``."""
    return StructType.fromDDL(
        f"msg_offset bigint, before {row_ddl}, after {row_ddl}, source {SOURCE_DDL}, "
        f"op string, ts_ms bigint")


def read_envelopes(spark: SparkSession, path: str, row_ddl: str) -> DataFrame:
    """Batch read of landed envelopes with a declared schema (nothing inferred)."""
    return spark.read.schema(envelope_schema(row_ddl)).parquet(path)


def read_envelope_stream(spark: SparkSession, path: str, row_ddl: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes landed as parquet files, read as a stream with a declared schema."""
    reader = spark.readStream.schema(envelope_schema(row_ddl))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def log_position() -> Column:
    """Sortable log position ``(file, pos, row)`` of an envelope."""
    return F.struct(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                    F.col("source.row").alias("row"))


def row_key(key: str = "id") -> Column:
    """Primary key of the changed row, from the after image or, for a delete, the before."""
    return F.coalesce(F.col(f"after.{key}"), F.col(f"before.{key}"))


def of_table(envelopes: DataFrame, db: str, table: str) -> DataFrame:
    """Envelopes of one captured table.  Both comparisons are exact and reach the scan."""
    return envelopes.filter((F.col("source.db") == db) & (F.col("source.table") == table))


def of_tables(envelopes: DataFrame, tables: list[tuple[str, str]]) -> DataFrame:
    cond = F.lit(False)
    for db, table in tables:
        cond = cond | ((F.col("source.db") == db) & (F.col("source.table") == table))
    return envelopes.filter(cond)


def capture_select(envelopes: DataFrame, tables: list[tuple[str, str]] | None = None,
                   mode: str = "initial", start_ms: int | None = None) -> DataFrame:
    """Envelopes of the listed tables under a startup mode, one row per ``msg_offset``.

    ``initial``: the snapshot, then the whole log.  ``latest``: only log changes
    (op c, u, d) produced at or after ``start_ms``.
    """
    tables = tables or [("plant_ops", "yield_records")]
    selected = of_tables(envelopes, tables)
    if mode == "latest":
        if start_ms is None:
            raise ValueError("mode 'latest' needs start_ms")
        selected = selected.filter(F.col("op").isin("c", "u", "d")
                                   & (F.col("source.ts_ms") >= F.lit(start_ms)))
    elif mode != "initial":
        raise ValueError(f"unknown startup mode {mode!r}")
    return (selected
            .select("msg_offset", "op", F.col("source.table").alias("source_table"),
                    row_key().alias("id"))
            .dropDuplicates(["msg_offset"]))


def after_image(envelopes: DataFrame, fields: list[str]) -> DataFrame:
    """``msg_offset`` and the after image of every envelope that has one."""
    return (envelopes.filter(F.col("after").isNotNull())
            .select("msg_offset", *[F.col(f"after.{f}").alias(f) for f in fields]))


def classify(envelopes: DataFrame) -> DataFrame:
    """Change type from the images alone: update, insert, delete or unknown."""
    b, a = F.col("before").isNotNull(), F.col("after").isNotNull()
    kind = (F.when(b & a, "update").when(a, "insert").when(b, "delete").otherwise("unknown"))
    return envelopes.select("msg_offset", kind.alias("change_type"))


def insert_json(envelopes: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """An insert (after only) becomes its row as JSON; every other envelope ``{}``.

    NULL fields are left out of the object; timestamps are written as text.
    """
    is_insert = F.col("after").isNotNull() & F.col("before").isNull()
    as_json = F.to_json(F.col("after"), {"timestampNTZFormat": timestamp_format,
                                         "ignoreNullFields": "true"})
    return envelopes.select("msg_offset",
                            F.when(is_insert, as_json).otherwise(F.lit("{}")).alias("json"))


def to_changelog(envelopes: DataFrame, fields: list[str]) -> DataFrame:
    """Typed changelog rows with change kind and log position.

    r and c give ``+I`` from the after image, u gives ``-U`` (before) and ``+U``
    (after), d gives ``-D`` (before); other codes give nothing.  Redelivered
    envelopes are dropped first, so each change appears once.
    """
    unique = envelopes.dropDuplicates(["msg_offset"])
    img = lambda side: F.struct(*[F.col(f"{side}.{f}").alias(f) for f in fields])
    images = (F.when(F.col("op").isin("r", "c"), F.array(F.struct(F.lit(INSERT).alias("kind"),
                                                                   img("after").alias("img"))))
              .when(F.col("op") == "u", F.array(
                  F.struct(F.lit(UPDATE_BEFORE).alias("kind"), img("before").alias("img")),
                  F.struct(F.lit(UPDATE_AFTER).alias("kind"), img("after").alias("img"))))
              .when(F.col("op") == "d", F.array(F.struct(F.lit(DELETE).alias("kind"),
                                                         img("before").alias("img")))))
    return (unique
            .select(F.explode(images).alias("c"), F.col("source.file").alias("log_file"),
                    F.col("source.pos").alias("log_pos"), F.col("source.row").alias("log_row"))
            .select(*[F.col(f"c.img.{f}").alias(f) for f in fields], F.col("c.kind").alias("kind"),
                    "log_file", "log_pos", "log_row"))
