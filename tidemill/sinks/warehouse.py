"""Labelled, replay-safe batch loads into a warehouse table.

Each micro-batch is loaded under the label ``<prefix>_<batch_id>``.  A label
that is already loaded is skipped, so a batch replayed after a restart is not
loaded twice.  The default loader lands each label as a parquet folder whose
``_SUCCESS`` marker records the completed load; another loader (for example a
warehouse's HTTP stream load) can be passed in with the same interface.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemill.session import path_exists


@dataclass
class WarehouseSettings:
    """Settings of a topic-to-warehouse copy, as read from a YAML or JSON file."""
    table: str
    label_prefix: str
    topic: str = "warehouse_feed"
    starting_offsets: str = "earliest"
    trigger_seconds: int = 5
    options: dict = field(default_factory=dict)


def load_settings(path: str) -> WarehouseSettings:
    """Read settings from ``path`` (``.yaml``/``.yml`` or ``.json``)."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    if os.path.splitext(path)[1] in (".yaml", ".yml"):
        import yaml
        data = yaml.safe_load(text)
    else:
        data = json.loads(text)
    return WarehouseSettings(**data)


def label_path(table_root: str, label: str) -> str:
    return f"{table_root.rstrip('/')}/label={label}"


def is_loaded(spark: SparkSession, table_root: str, label: str) -> bool:
    return path_exists(spark, label_path(table_root, label) + "/_SUCCESS")


def parquet_loader(table_root: str) -> Callable[[DataFrame, str], None]:
    def load(df: DataFrame, label: str) -> None:
        df.write.mode("overwrite").parquet(label_path(table_root, label))
    return load


def load_batch(df: DataFrame, batch_id: int, settings: WarehouseSettings,
               loader: Callable[[DataFrame, str], None] | None = None) -> bool:
    """Load one batch under its label; False when that label was loaded before."""
    label = f"{settings.label_prefix}_{batch_id}"
    if is_loaded(df.sparkSession, settings.table, label):
        return False
    (loader or parquet_loader(settings.table))(df, label)
    return True


def read_loaded(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """Every loaded label of a parquet-landed warehouse table."""
    if not path_exists(spark, table_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_root).drop("label")
