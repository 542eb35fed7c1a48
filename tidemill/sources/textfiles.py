"""Whole text files as a table, and the lines and tokens inside them.

A file table has one row per file: ``path``, ``modification_time``, ``length``
and ``content`` (bytes), which is the shape Spark's ``binaryFile`` source gives
for a folder.  Lines and tokens are derived with column expressions, so each
file is split by the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import content_line_structs, content_lines, space_tokens
from tidemill.operators.scan import Scan, prefix_scan


def read_text_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root``, nested folders included, as a file table."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz")
                     .alias("modification_time"), "length", "content")


def file_inventory(files: DataFrame, root: str | None = None) -> DataFrame:
    """Path, name, size and modification time of every file (content is never read)."""
    if root:
        files = files.filter(F.col("path").startswith(root))
    return files.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                        F.col("length").alias("size"), "modification_time")


def lines(files: DataFrame) -> DataFrame:
    """One row per line: ``path, line_no, line`` (line endings removed)."""
    return files.select("path", F.posexplode(content_lines("content")).alias("line_no", "line")) \
                .withColumn("line_no", F.col("line_no").cast("bigint"))


def lines_with_offsets(files: DataFrame, lines_per_block: int = 4096) -> DataFrame:
    """Lines with the byte offset at which each starts (CRLF counts two bytes).

    The offset is a running sum of the raw line lengths per file, split into
    blocks of lines so a very large file is summed by many tasks.
    """
    exploded = files.select("path", F.posexplode(content_line_structs("content"))
                            .alias("line_no", "l")).select(
        "path", F.col("line_no").cast("bigint").alias("line_no"),
        F.col("l.line").alias("line"), F.col("l.raw_bytes").alias("_raw"))
    scanned = prefix_scan(exploded, ["path"], ["line_no"],
                          [Scan("_before", "sum", F.col("_raw"), exclusive=True)],
                          [F.floor(F.col("line_no") / lines_per_block)])
    return scanned.select("path", "line_no",
                          F.coalesce("_before", F.lit(0)).cast("bigint").alias("byte_offset"),
                          "line")


def tokens(files: DataFrame) -> DataFrame:
    """One row per token occurrence: ``path, line_no, pos, word``."""
    return (lines(files)
            .select("path", "line_no", F.posexplode(space_tokens("line")).alias("pos", "word")))


def line_tokens(files: DataFrame) -> DataFrame:
    """One row per line with its token array: ``path, line_no, tokens``."""
    return lines(files).select("path", "line_no", space_tokens("line").alias("tokens"))


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file under ``root`` via Spark's text source: ``path, line``.

    Large files are split across tasks (``spark.sql.files.maxPartitionBytes``),
    so this is the reader for jobs that need tokens but not line numbers.  Lines
    end at ``\\n``; one ``\\r`` before it is removed; a final ``\\n`` does not
    start another line.
    """
    df = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
          .text(root))
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.regexp_replace("value", r"\r\z", "").alias("line"))


def line_tokens_of(lines_df: DataFrame) -> DataFrame:
    """One row per token of a ``line`` column (no positions)."""
    return lines_df.select(F.explode(space_tokens("line")).alias("word"))
