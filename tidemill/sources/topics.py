"""Topic messages: raw values from a start position, and typed JSON records.

A topic table has ``topic, kafka_partition, msg_offset, msg_key, payload,
publish_time``, the same columns a Kafka source yields after casting the value
to text (``read_kafka`` maps them).  Decoding is separate from transport, so
the same functions serve a Kafka stream and a landed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json as js
from tidemill.sources.lines import Parsed


def read_kafka(spark: SparkSession, servers: str, topics: list[str],
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Kafka records as a topic table (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return df.select("topic", F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("payload"),
                     F.col("timestamp").cast("timestamp_ntz").alias("publish_time"))


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def values_from(messages: DataFrame, topic: str, start: str | dict[int, int] = "earliest"
                ) -> DataFrame:
    """Raw values of one topic from ``earliest`` or from a first offset per partition.

    Partitions missing from the map start at their end and give nothing.
    """
    msgs = of_topic(messages, topic)
    if start != "earliest":
        if not start:
            return msgs.limit(0).select("kafka_partition", "msg_offset",
                                        F.col("payload").alias("value"))
        starts = F.create_map(*[x for p, o in start.items() for x in (F.lit(p), F.lit(o))])
        msgs = msgs.filter(F.col("msg_offset") >= F.element_at(starts, F.col("kafka_partition")))
    return msgs.select("kafka_partition", "msg_offset", F.col("payload").alias("value"))


def decode_objects(messages: DataFrame, fields: dict[str, Column], keep: list[str]) -> Parsed:
    """Messages whose payload is a JSON object, with typed fields; others are rejected.

    ``fields`` maps output names to expressions over the parsed value ``_v``.
    """
    staged = messages.select(*keep, "payload", js.parse("payload").alias("_v"))
    ok = js.is_object(F.col("_v"))
    valid = staged.filter(ok).select(*keep, *[e.alias(n) for n, e in fields.items()])
    rejected = staged.filter(~ok).select(*keep, "payload")
    return Parsed(valid, rejected)


def user_fields() -> dict[str, Column]:
    v = F.col("_v")
    return {"id": js.integer_field(v, "id"), "name": js.string_field(v, "name")}


def usable_by_int_id(messages: DataFrame, fields: dict[str, Column], keep: list[str]
                     ) -> DataFrame:
    """Decoded objects whose ``id`` is a JSON integer within INT."""
    return decode_objects(messages, fields, keep).valid.filter(F.col("id").isNotNull())


def explode_user_arrays(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of a JSON array payload that has keys id, name and age.

    Payloads that are NULL, blank, invalid or not arrays give no rows.  Key
    presence counts, not value: ``id`` and ``age`` are read leniently (fractions
    truncate, integer text parses, anything else is 0) and ``name`` is the text
    of a string or the JSON text of any other value.
    """
    v = js.parse("payload")
    elems = messages.select(*keep, F.posexplode(
        F.when(js.is_array(v), F.try_variant_get(v, "$", "array<variant>"))).alias("pos", "_e"))
    e = F.col("_e")
    present = js.has_field(e, "id") & js.has_field(e, "name") & js.has_field(e, "age")
    return elems.filter(present).select(
        *keep, F.col("pos").cast("int").alias("pos"),
        js.lenient_integer(js.field(e, "id"), "bigint").alias("id"),
        js.text_or_json(js.field(e, "name")).alias("name"),
        js.lenient_integer(js.field(e, "age"), "int").alias("age"))
