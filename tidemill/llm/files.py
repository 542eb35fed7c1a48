"""Tokenizer files, read once by the driver and shipped to the tasks."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of one tokenizer file (a few MB whatever the corpus)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
