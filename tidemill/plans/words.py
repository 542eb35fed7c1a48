"""Jobs over a folder of text files (``text_files``: path, modification_time, length, content).

Lines are split at ``\\n`` with one ``\\r`` removed; tokens are split at single
spaces (see ``tidemill.functions.text.space_tokens``).  Arrival order is path
(text order), then line number, then token position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import content_lines
from tidemill.operators.scan import Scan, prefix_scan
from tidemill.operators.sketches import heavy_hitters
from tidemill.session import table_path
from tidemill.sinks.text import write_lines
from tidemill.sources import textfiles as tf

# Lines per arrival block of one file in the running word scans.
LINE_BLOCK = 4096
DATA_ROOT = "file:/data/in/"


def text_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "text_files"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token, the empty token included (exact match)."""
    return tf.tokens(text_files(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_folder(spark: SparkSession, root: str) -> DataFrame:
    """Word count straight from a folder of text files, splitting large files across tasks."""
    return (tf.line_tokens_of(tf.read_text_lines(spark, root))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def write_word_count(counts: DataFrame, out_dir: str) -> None:
    """Write ``word<TAB>count`` lines into a folder that must not exist yet."""
    write_lines(counts, out_dir, ["word", "count"], sep="\t", mode="errorifexists")


def _running_counts(spark: SparkSession, folder: str) -> DataFrame:
    toks = tf.tokens(text_files(spark, folder))
    return prefix_scan(toks, ["word"], ["path", "line_no", "pos"],
                       [Scan("count_so_far", "count", F.lit(1))],
                       [F.col("path"), F.floor(F.col("line_no") / LINE_BLOCK)])


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each token occurrence with how often its word has occurred up to it."""
    return _running_counts(spark, folder).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "word", "count_so_far")


def running_word_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per occurrence, the word's merged state map; keyed by word it holds one entry."""
    return _running_counts(spark, folder).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"),
        F.create_map("word", "count_so_far").alias("state"))


def word_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each word, the files that hold it, how often, and from which line."""
    found = (tf.tokens(text_files(spark, folder)).filter("word <> ''").groupBy("word", "path")
             .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").cast("bigint").alias("first_line")))
    files = found.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return found.join(files, "word").select("word", "path", "occurrences", "first_line", "files")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tf.line_tokens(text_files(spark, folder))


def line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return tf.lines_with_offsets(text_files(spark, folder))


def file_inventory(spark: SparkSession, folder: str, root: str = DATA_ROOT) -> DataFrame:
    return tf.file_inventory(text_files(spark, folder), root)


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Total lines (empty ones included) and number of files."""
    return (text_files(spark, folder)
            .agg(F.sum(F.size(content_lines("content"))).cast("bigint").alias("n_lines"),
                 F.count(F.lit(1)).alias("n_files"))
            .select(F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), "n_files"))


def approx_word_heavy_hitters(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Words with at least ``1/k`` of all tokens, from a Misra-Gries sketch and an exact recount."""
    return heavy_hitters(tf.tokens(text_files(spark, folder)), "word", k)


# Independent formulations in DuckDB SQL over the same tables, used by the tests.
LINES_SQL = """
WITH f AS (SELECT path, decode(content) AS t FROM text_files),
s AS (SELECT path, t, string_split(t, chr(10)) AS parts FROM f),
k AS (SELECT path, CASE WHEN t = '' OR suffix(t, chr(10)) THEN parts[1:len(parts) - 1]
                        ELSE parts END AS parts FROM s)
SELECT path, CAST(i - 1 AS BIGINT) AS line_no,
       CASE WHEN suffix(parts[i], chr(13)) THEN parts[i][1:-2] ELSE parts[i] END AS line,
       parts[i] AS raw
FROM k, range(1, len(parts) + 1) r(i)
"""

TOKENS_SQL = f"""
WITH l AS ({LINES_SQL}),
t AS (SELECT path, line_no,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                  ELSE string_split(rtrim(line, ' '), ' ') END AS tokens FROM l)
SELECT path, line_no, CAST(j - 1 AS INTEGER) AS pos, tokens[j] AS word
FROM t, range(1, len(tokens) + 1) r(j)
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
SELECT path, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY path, line_no, pos) AS count_so_far
FROM ({TOKENS_SQL})"""

WORD_FILE_INDEX_SQL = f"""
SELECT word, path, count(*) AS occurrences, min(line_no) AS first_line,
       count(*) OVER (PARTITION BY word) AS files
FROM ({TOKENS_SQL}) WHERE word <> '' GROUP BY word, path"""

TOKENIZE_SQL = f"""
SELECT path, line_no,
       CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
            ELSE string_split(rtrim(line, ' '), ' ') END AS tokens FROM ({LINES_SQL})"""

LINE_OFFSETS_SQL = f"""
WITH l AS ({LINES_SQL})
SELECT path, line_no,
       CAST(coalesce(sum(octet_length(encode(raw)) + 1) OVER (PARTITION BY path ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset,
       line
FROM l"""

COUNT_LINES_SQL = f"""
SELECT (SELECT count(*) FROM ({LINES_SQL})) AS n_lines, (SELECT count(*) FROM text_files) AS n_files"""

FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length AS size, modification_time
FROM text_files WHERE starts_with(path, 'file:/data/in/')"""
