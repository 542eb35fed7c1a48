"""Topic streams: a keyed left join kept in an upsert topic, warehouse loads and consumers.

Topics are read from Kafka (``sources.topics.read_kafka``) or, for landed
messages, as a parquet file stream with the same declared columns.  The
checkpoint folder plays the part of a consumer group: a restarted query resumes
after the last committed batch.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from tidemill.functions import json as js
from tidemill.sinks.quarantine import write_quarantine
from tidemill.sinks.topic import keyed_records, write_records
from tidemill.sinks.warehouse import WarehouseSettings, label_path, load_batch
from tidemill.sources import topics as tp

TOPIC_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("kafka_partition", IntegerType()),
    StructField("msg_offset", LongType()), StructField("msg_key", StringType()),
    StructField("payload", StringType()), StructField("publish_time", TimestampNTZType())])


def read_topic_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic messages as a stream with a declared schema."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


_SIDE_STATE = StructType([
    StructField("publish_time", TimestampNTZType()), StructField("kafka_partition", IntegerType()),
    StructField("msg_offset", LongType()), StructField("value", IntegerType()),
    StructField("text", StringType()), StructField("present", BooleanType())])


def _py(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v.item() if hasattr(v, "item") else v


class LatestPairProcessor(StatefulProcessor):
    """Per id: the latest left (name) and right (age) message; emits the joined row
    whenever the left side exists and either side changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.left = handle.getValueState("left", _SIDE_STATE)
        self.right = handle.getValueState("right", _SIDE_STATE)

    @staticmethod
    def _newer(msg: tuple, current) -> bool:
        return current is None or tuple(msg[:3]) > tuple(current[:3])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        left = self.left.get() if self.left.exists() else None
        right = self.right.get() if self.right.exists() else None
        changed = False
        for rec in batch.itertuples(index=False):
            msg = (_py(rec.publish_time), int(rec.kafka_partition), int(rec.msg_offset),
                   None if _py(rec.age) is None else int(_py(rec.age)), _py(rec.name), True)
            if rec.side == "a" and self._newer(msg, left):
                left, changed = msg, True
            elif rec.side == "b" and self._newer(msg, right):
                right, changed = msg, True
        if left is not None:
            self.left.update(tuple(left))
        if right is not None:
            self.right.update(tuple(right))
        if changed and left is not None:
            yield pd.DataFrame([{
                "idA": int(key[0]), "name": left[4],
                "idB": int(key[0]) if right is not None else None,
                "age": right[3] if right is not None else None}], dtype=object)

    def close(self) -> None:
        pass


_COUNT_STATE = StructType([StructField("total_count", LongType()),
                           StructField("last_updated", TimestampNTZType())])


class CountLastSeenProcessor(StatefulProcessor):
    """Per id: message count and latest publish time, emitted as a changelog.

    The first message emits ``+I``; every later one emits ``-U`` with the previous
    row and ``+U`` with the new one.  Every message counts, in whatever order it
    arrives; the source's checkpoint keeps a message from being read twice.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", _COUNT_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(
            ["publish_time", "kafka_partition", "msg_offset"], kind="stable")
        cur = tuple(self.state.get()) if self.state.exists() else None
        out = []
        for rec in batch.itertuples(index=False):
            t = _py(rec.publish_time)
            if cur is None:
                cur = (1, t)
                out.append(("+I", *cur))
            else:
                new = (cur[0] + 1, max(cur[1], t))
                out.append(("-U", *cur))
                out.append(("+U", *new))
                cur = new
        if cur is not None:
            self.state.update(cur)
        if out:
            yield pd.DataFrame([(int(key[0]), *r) for r in out],
                               columns=["id", "kind", "total_count", "last_updated"], dtype=object)

    def close(self) -> None:
        pass


def count_last_seen_changes(messages: DataFrame, topic: str = "topic_a") -> DataFrame:
    """Streaming changelog of the per-id count and last-seen time of usable messages."""
    usable = usable_sides(messages, topic, "\x00none").filter(F.col("side") == "a")
    return (usable.groupBy("id").transformWithStateInPandas(
        CountLastSeenProcessor(),
        StructType.fromDDL("id int, kind string, total_count bigint, last_updated timestamp_ntz"),
        "Append", "None"))


_LEFT_ROW = StructType([StructField("kafka_partition", IntegerType()),
                        StructField("msg_offset", LongType()), StructField("name", StringType())])
_RIGHT_ROW = StructType([StructField("kafka_partition", IntegerType()),
                         StructField("msg_offset", LongType()), StructField("age", IntegerType())])
LEFT_JOIN_CHANGES = ("kind string, a_partition int, a_offset bigint, idA int, name string, "
                     "b_partition int, b_offset bigint, idB int, age int")


class UnboundedLeftJoinProcessor(StatefulProcessor):
    """Stream left join without retention, as a changelog.

    A left message with no partner yet emits a NULL-padded row (``+I``); the first
    partner retracts it (``-D``) and every pair is added (``+I``).  Both sides are
    kept in list state per id, so the state grows with the messages, as the join
    has no time bound.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lefts = handle.getListState("lefts", _LEFT_ROW)
        self.rights = handle.getListState("rights", _RIGHT_ROW)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(
            ["publish_time", "kafka_partition", "msg_offset"], kind="stable")
        lefts = [tuple(x) for x in self.lefts.get()] if self.lefts.exists() else []
        rights = [tuple(x) for x in self.rights.get()] if self.rights.exists() else []
        new_lefts, new_rights, out = [], [], []
        k = int(key[0])

        def row(kind, left, right):
            pad = (None, None, None, None)
            other = (right[0], right[1], k, right[2]) if right is not None else pad
            return (kind, left[0], left[1], k, left[2], *other)

        for rec in batch.itertuples(index=False):
            if rec.side == "a":
                left = (int(rec.kafka_partition), int(rec.msg_offset), _py(rec.name))
                if rights:
                    out.extend(row("+I", left, r) for r in rights)
                else:
                    out.append(row("+I", left, None))
                lefts.append(left)
                new_lefts.append(left)
            else:
                age = _py(rec.age)
                right = (int(rec.kafka_partition), int(rec.msg_offset),
                         None if age is None else int(age))
                if not rights:
                    out.extend(row("-D", left, None) for left in lefts)
                out.extend(row("+I", left, right) for left in lefts)
                rights.append(right)
                new_rights.append(right)
        if new_lefts:
            self.lefts.appendList(new_lefts)
        if new_rights:
            self.rights.appendList(new_rights)
        if out:
            cols = [c.split()[0] for c in LEFT_JOIN_CHANGES.split(", ")]
            yield pd.DataFrame(out, columns=cols, dtype=object)

    def close(self) -> None:
        pass


def left_join_changes(messages: DataFrame) -> DataFrame:
    """Changelog of ``topic_a LEFT JOIN topic_b ON id`` over every message pair."""
    return (usable_sides(messages).groupBy("id").transformWithStateInPandas(
        UnboundedLeftJoinProcessor(), StructType.fromDDL(LEFT_JOIN_CHANGES), "Append", "None"))


def usable_sides(messages: DataFrame, left_topic: str = "topic_a",
                 right_topic: str = "topic_b") -> DataFrame:
    """Left and right messages that are JSON objects with an integer id, tagged by side."""
    v = js.parse("payload")
    typed = (messages.filter(F.col("topic").isin(left_topic, right_topic))
             .select("topic", "kafka_partition", "msg_offset", "publish_time", v.alias("_v")))
    return (typed.filter(js.is_object(F.col("_v")))
            .select(F.when(F.col("topic") == left_topic, "a").otherwise("b").alias("side"),
                    "kafka_partition", "msg_offset", "publish_time",
                    js.integer_field(F.col("_v"), "id").alias("id"),
                    js.string_field(F.col("_v"), "name").alias("name"),
                    js.integer_field(F.col("_v"), "age").alias("age"))
            .filter(F.col("id").isNotNull()))


def start_topic_join_upsert(spark: SparkSession, messages: DataFrame, target: str,
                            checkpoint_dir: str, servers: str | None = None,
                            available_now: bool = True):
    """Keep ``topic_a LEFT JOIN topic_b ON id`` in a keyed topic (key ``{idA}``).

    Each changed join result is written as a JSON key/value record whose
    timestamp is the processing time of the write (the ``ts`` column).
    """
    out_schema = StructType.fromDDL("idA int, name string, idB int, age int")
    joined = (usable_sides(messages).groupBy("id")
              .transformWithStateInPandas(LatestPairProcessor(), out_schema, "Append", "None")
              .withColumn("ts", F.current_timestamp()))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_records(keyed_records(batch, ["idA"], ["idA", "name", "idB", "age", "ts"], "ts"),
                      target, servers)

    writer = joined.writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                 checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="2 seconds")
    return writer.start()


WAREHOUSE_FIELDS = "kafka_partition int, msg_offset bigint, id bigint, name string, age int, ts timestamp_ntz"


def decode_warehouse_rows(messages: DataFrame):
    v = F.col("_v")
    fields = {"id": js.integer_field(v, "id", "bigint"), "name": js.string_field(v, "name"),
              "age": js.integer_field(v, "age", "int"), "ts": js.timestamp_text_field(v, "ts")}
    return tp.decode_objects(messages, fields, ["kafka_partition", "msg_offset"])


def start_topic_to_warehouse(spark: SparkSession, messages: DataFrame,
                             settings: WarehouseSettings, checkpoint_dir: str,
                             quarantine_path: str, available_now: bool = True,
                             loader: Callable | None = None):
    """Copy the feed into the warehouse in batches labelled ``<prefix>_<batch_id>``."""
    feed = tp.of_topic(messages, settings.topic)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = decode_warehouse_rows(batch)
        # Quarantine first, under the batch's label: a batch replayed after a stop at any
        # point writes the same folder again, and only a complete batch counts as loaded.
        write_quarantine(parsed.rejected, label_path(quarantine_path, f"{settings.label_prefix}_{batch_id}"),
                         "payload is not a JSON object", mode="overwrite")
        load_batch(parsed.valid, batch_id, settings, loader)

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{settings.trigger_seconds} seconds")
    return writer.start()


def start_topic_consumer(spark: SparkSession, messages: DataFrame, topic: str,
                         handler: Callable[[DataFrame, int], None], group_dir: str,
                         start: str | dict[int, int] = "earliest", available_now: bool = True):
    """Hand each batch of raw values of ``topic`` to ``handler``.

    ``group_dir`` is the checkpoint that records the committed read positions, so
    a restart continues after the last processed batch.  ``start`` applies to the
    first run: ``earliest`` or a first offset per partition.
    """
    values = tp.values_from(messages, topic, start)
    writer = (values.writeStream.foreachBatch(handler).option("checkpointLocation", group_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="2 seconds")
    return writer.start()
