"""Tab-separated files whose name picks the layout: order files and product files.

An order file (name contains ``order``, case-sensitive) has lines
``id<TAB>pd_id<TAB>amount``; any other file is a product file with lines
``pd_id<TAB>pd_name``.  Input is a line table ``file_name, line_no, line``,
either given or derived from a folder by ``lines_of_folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.parse import split_exact, strict_int
from tidemill.sources.lines import Parsed
from tidemill.sources.textfiles import lines, read_text_folder

ORDER_MARKER = "order"


def lines_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """Line table of every file under ``root``: base file name, 0-based line number, line."""
    files = read_text_folder(spark, root)
    return lines(files).select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                               "line_no", "line")


def scan(tagged_lines: DataFrame, marker: str = ORDER_MARKER) -> Parsed:
    """Decode every line by its file's layout into one tagged table.

    Columns: ``file_name, line_no, kind, id, pd_id, amount, pd_name``; fields of
    the other layout are NULL.  Lines that do not fit their layout are rejected.
    """
    f = split_exact("line", "\t")
    is_order = F.instr(F.col("file_name"), marker) > 0
    staged = tagged_lines.select(
        "file_name", "line_no", "line",
        F.when(is_order, F.lit("order")).otherwise(F.lit("product")).alias("kind"),
        f.alias("_f"))
    amount = strict_int(F.col("_f")[2])
    typed = staged.select(
        "file_name", "line_no", "line", "kind",
        F.when(F.col("kind") == "order", F.col("_f")[0]).alias("id"),
        F.when(F.col("kind") == "order", F.col("_f")[1]).otherwise(F.col("_f")[0]).alias("pd_id"),
        F.when(F.col("kind") == "order", amount).alias("amount"),
        F.when(F.col("kind") == "product", F.col("_f")[1]).alias("pd_name"),
        (F.when(F.col("kind") == "order", (F.size("_f") == 3) & amount.isNotNull())
         .otherwise(F.size("_f") == 2)).alias("_ok"))
    cols = ["file_name", "line_no", "kind", "id", "pd_id", "amount", "pd_name"]
    return Parsed(typed.filter("_ok").select(*cols),
                  typed.filter(~F.col("_ok")).select("file_name", "line_no", "line"))


def orders(tagged_lines: DataFrame) -> DataFrame:
    """Valid order lines: ``file_name, line_no, id, pd_id, amount``."""
    return (scan(tagged_lines).valid.filter(F.col("kind") == "order")
            .select("file_name", "line_no", "id", "pd_id", "amount"))


def products(tagged_lines: DataFrame) -> DataFrame:
    """Product names, the last line per ``pd_id`` winning by (file_name, line_no)."""
    return (scan(tagged_lines).valid.filter(F.col("kind") == "product")
            .groupBy("pd_id")
            .agg(F.max_by("pd_name", F.struct("file_name", "line_no")).alias("pd_name")))
