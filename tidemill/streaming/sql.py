"""SQL text over live topics: each topic is a streaming view, and the result is kept by a stream.

The same views can be laid over a table of messages, so one text serves both.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemill.functions import json as js
from tidemill.session import path_exists
from tidemill.sources import topics as tp

MESSAGES = ("topic string, kafka_partition int, msg_offset bigint, msg_key string, payload string, "
            "publish_time timestamp_ntz")
KEYS = ["kafka_partition", "msg_offset", "msg_key", "publish_time"]


def message_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic messages as a stream; ``sources.topics.read_kafka`` gives the same columns."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def users(payload: Column | str) -> Column:
    """The users of a JSON array as ``ARRAY<STRUCT<id, name, age>>``, for SQL to unnest.

    Elements without one of the keys are left out; any other payload gives NULL.
    """
    value = js.parse(payload)
    elements = F.when(js.is_array(value), F.try_variant_get(value, "$", "array<variant>"))
    named = F.filter(elements, lambda e: js.has_field(e, "id") & js.has_field(e, "name") & js.has_field(e, "age"))
    return F.transform(named, lambda e: F.struct(
        js.lenient_integer(js.field(e, "id"), "bigint").alias("id"), js.text_or_json(js.field(e, "name")).alias("name"),
        js.lenient_integer(js.field(e, "age"), "int").alias("age")))


def register_topic_views(messages: DataFrame) -> list[str]:
    """Offer topics to SQL under their names, from a stream or a table of messages.

    ``topic_a`` has ``id, name``, ``topic_b`` has ``id, age``, ``warehouse_feed`` all of these and
    ``ts``, and ``user_batch`` an array column ``users``; all have the columns of a message's place.
    """
    value = F.col("_v")
    fields = {"id": js.integer_field(value, "id"), "name": js.string_field(value, "name"),
              "age": js.integer_field(value, "age"), "ts": js.timestamp_text_field(value, "ts")}
    views = {topic: tp.decode_objects(tp.of_topic(messages, topic), {name: fields[name] for name in names}, KEYS).valid
             for topic, names in (("topic_a", ["id", "name"]), ("topic_b", ["id", "age"]),
                                  ("warehouse_feed", ["id", "name", "age", "ts"]))}
    views["user_batch"] = tp.of_topic(messages, "user_batch").select(*KEYS, users("payload").alias("users"))
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def start_sql(spark: SparkSession, sql: str, target_root: str, checkpoint_dir: str, aggregates: bool,
              available_now: bool = True):
    """Keep the result of a query over streaming views.

    A query that ``aggregates`` writes its whole result with every batch; any other adds rows.
    """
    result = spark.sql(sql)
    if not result.isStreaming:
        raise ValueError("the query reads no streaming view")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_root}/batch_id={batch_id}")

    writer = (result.writeStream.outputMode("complete" if aggregates else "append").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_sql_result(spark: SparkSession, sql: str, target_root: str, aggregates: bool) -> DataFrame:
    """The result of ``start_sql`` so far; the views must still be registered."""
    schema = spark.sql(sql).schema
    if not path_exists(spark, target_root):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(target_root)
    if aggregates:
        # from the names of the files, as the last result may have no rows
        last = max(int(re.search(r"/batch_id=(\d+)/", file)[1]) for file in stored.inputFiles())
        stored = stored.where(F.col("batch_id") == last)
    return stored.drop("batch_id")
