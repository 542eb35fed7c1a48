"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All but the last return the
columns of ``docs``, whatever they are, and only drop rows.  ``folder`` holds the
other tables that a stage may need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.files import tokenizer_file
from tidemill.llm.jobs import GOOD_ENOUGH
from tidemill.llm.language_id import language, learn_languages
from tidemill.llm.near_duplicates import near_duplicates
from tidemill.llm.packing import cut_pieces, pack
from tidemill.llm.quality import learn_quality, quality
from tidemill.session import shared_folder


def _where(docs: DataFrame, value: Column, condition: str) -> DataFrame:
    """Rows of ``docs`` whose ``value`` meets a condition, with their own columns only."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return docs.select(row.alias("row"), value.alias("value")).where(condition).select("row.*")


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like one of the languages that ``docs`` is labelled with."""
    return _where(docs, language("text", learn_languages(docs), docs), "value.accepted")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the labelled ones show to be worth training on."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _where(docs, quality("text", learn_quality(docs, labels), docs), f"value >= {GOOD_ENOUGH}")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most runs of five words.

    Documents without an id stay.
    """
    copies = near_duplicates(docs, length=5).where("NOT kept").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4,096."""
    return pack(cut_pieces(docs, tokenizer_file("word_bpe_49k.json"), 4096), 4096)


STAGES = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each stage's result in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
