"""Each operator applied to a folder of tables, with the settings for production.

Every job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns
a DataFrame.  Tokenizer files come from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.binary_search import nearest_codes, sign_code
from tidemill.llm.byte_bpe import encode
from tidemill.llm.checkpoints import saved
from tidemill.llm.files import tokenizer_file
from tidemill.llm.language_id import language, learn_languages
from tidemill.llm.near_duplicates import near_duplicates
from tidemill.llm.packing import cut_pieces, pack
from tidemill.llm.quality import learn_quality, quality
from tidemill.llm.secret_scan import find_secrets
from tidemill.llm.sharding import mixed_shards
from tidemill.llm.token_counts import count_tokens
from tidemill.llm.vector_codes import compress, learn_codebooks
from tidemill.llm.vector_search import nearest

SHARDS = 40
GOOD_ENOUGH = 0.3  # least quality score of a text worth training on


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold per id, so that the same documents are always held out."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models that a quarter of the documents is held out from.

    ``accepted`` tells whether the text reads like other texts of its language.
    """
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    models = learn_languages(docs, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), language("text", models, docs).alias("x")).select(
        "doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.accepted")


def similar_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors nearest to every hundredth one by the signs of their components."""
    codes = _table(spark, folder, "embeddings").select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(codes, F.col("vec_id") % 100 == 0, k=10)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most word pairs, each with one document to keep."""
    return near_duplicates(_table(spark, folder, "documents"), length=2)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return mixed_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier that a fifth of them is held out from."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 5) == 0
    classifier = learn_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), quality("text", classifier, docs).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 4,096 tokens."""
    return pack(cut_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 4096), 4096)


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; returns digests of the ids and of the decoded bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), digests=True).select("doc_id", "encoded.*")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, with its error and the error of all vectors of its label."""
    vectors = _table(spark, folder, "embeddings")
    books = learn_codebooks(vectors)
    entries = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    codes = saved(compress(vectors, books, keep=("label",)))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document: counts, and spans as kind:start:end."""
    def written(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
