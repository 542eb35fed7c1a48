"""Jobs over JSON topic messages (``topic_messages``).

``topic_a`` carries ``{"id", "name"}``, ``topic_b`` ``{"id", "age"}``,
``warehouse_feed`` ``{"id", "name", "age", "ts"}`` and ``user_batch`` arrays of
user objects.  Message order is ``(publish_time, kafka_partition, msg_offset)``;
the latest message per id is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json as js
from tidemill.functions.time import ntz_to_epoch_seconds
from tidemill.operators import windows as win
from tidemill.operators.joins import latest_by
from tidemill.operators.scan import Scan, prefix_scan
from tidemill.session import table_path
from tidemill.sources import topics as tp

MESSAGE_KEYS = ["kafka_partition", "msg_offset"]
ORDER_COLUMNS = ["publish_time", "kafka_partition", "msg_offset"]


def message_order():
    """Sort key of messages: publish time, then partition and offset."""
    return F.struct(*ORDER_COLUMNS)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "topic_messages"))


def topic_a(spark: SparkSession, folder: str) -> DataFrame:
    """Usable ``topic_a`` messages: JSON objects with an integer id; name typed as text."""
    v = F.col("_v")
    return tp.usable_by_int_id(tp.of_topic(messages(spark, folder), "topic_a"),
                               {"id": js.integer_field(v, "id"), "name": js.string_field(v, "name")},
                               [*MESSAGE_KEYS, "publish_time"])


def topic_b(spark: SparkSession, folder: str) -> DataFrame:
    v = F.col("_v")
    return tp.usable_by_int_id(tp.of_topic(messages(spark, folder), "topic_b"),
                               {"id": js.integer_field(v, "id"), "age": js.integer_field(v, "age")},
                               [*MESSAGE_KEYS, "publish_time"])


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per user from the messages of all topics; the latest known name and age win.

    A message is one user object or an array of them.  A field that is missing or of the
    wrong type leaves what earlier messages said.
    """
    v = js.parse("payload")
    users = F.when(js.is_object(v), F.array(v)).when(js.is_array(v), F.try_variant_get(v, "$", "array<variant>"))
    keys = ["publish_time", "topic", *MESSAGE_KEYS]
    u = F.col("user")
    said = (messages(spark, folder).select(*keys, F.posexplode(users).alias("position", "user"))
            .filter(js.is_object(u))
            .select(F.struct(*keys, "position").alias("at"), js.integer_field(u, "id", "bigint").alias("id"),
                    js.string_field(u, "name").alias("name"), js.integer_field(u, "age").alias("age")))
    return (said.filter("id IS NOT NULL").groupBy("id")
            .agg(F.max_by("name", F.when(F.col("name").isNotNull(), F.col("at"))).alias("name"),
                 F.max_by("age", F.when(F.col("age").isNotNull(), F.col("at"))).alias("age"),
                 F.count(F.lit(1)).alias("mentions"), F.max("at.publish_time").alias("last_seen")))


def topic_a_parsed(spark: SparkSession, folder: str):
    v = F.col("_v")
    fields = {"id": js.integer_field(v, "id"), "name": js.string_field(v, "name"),
              "ts": js.timestamp_text_field(v, "ts")}
    return tp.decode_objects(tp.of_topic(messages(spark, folder), "topic_a"), fields, MESSAGE_KEYS)


def topic_a_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``topic_a`` rows; ``topic_a_parsed(...).rejected`` is the quarantine."""
    return topic_a_parsed(spark, folder).valid


def topic_join_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest topic_a message per id left-joined to the latest topic_b message of that id.

    Both sides are reduced to one row per id first (partial-aggregated), so the
    join is one-to-one; ``ts`` is the processing time of the write.
    """
    a = latest_by(topic_a(spark, folder), "id", message_order(), ["name"])
    b = latest_by(topic_b(spark, folder), "id", message_order(), ["age"]).withColumn("idB", F.col("id"))
    joined = a.join(b, "id", "left")
    return joined.select(F.col("id").alias("idA"), "name", "idB", "age",
                         F.current_timestamp().alias("ts"))


def topic_left_join_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable topic_a message paired with every topic_b message of the same id.

    This is the final state of an unbounded left join: a padded row remains only
    for topic_a messages that never found a partner.
    """
    a = topic_a(spark, folder).select(F.col("kafka_partition").alias("a_partition"),
                                      F.col("msg_offset").alias("a_offset"),
                                      F.col("id").alias("idA"), "name")
    b = topic_b(spark, folder).select(F.col("kafka_partition").alias("b_partition"),
                                      F.col("msg_offset").alias("b_offset"),
                                      F.col("id").alias("idB"), "age")
    joined = a.join(b, a["idA"] == b["idB"], "left")
    return joined.select("a_partition", "a_offset", "idA", "name", "b_partition", "b_offset",
                         "idB", "age")


def user_batch_explode(spark: SparkSession, folder: str) -> DataFrame:
    return tp.explode_user_arrays(tp.of_topic(messages(spark, folder), "user_batch"), MESSAGE_KEYS)


def topic_count_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the per-id message count and last publish time."""
    return (topic_a(spark, folder).groupBy("id")
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.max("publish_time").alias("last_updated")))


def topic_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The same aggregate as a changelog: each new count retracts the previous row.

    Per id, message i (in message order) emits ``-U`` of count ``i-1`` (except the
    first, which is ``+I``) and ``+U`` of count ``i``, with the running latest time.
    """
    a = topic_a(spark, folder)
    scanned = prefix_scan(a, ["id"], ORDER_COLUMNS,
                          [Scan("n", "count", F.lit(1)),
                           Scan("last", "max", F.col("publish_time")),
                           Scan("prev_last", "max", F.col("publish_time"), exclusive=True)],
                          [F.to_date("publish_time")])
    rows = F.when(F.col("n") == 1, F.array(F.struct(F.lit("+I").alias("kind"),
                                                    F.col("n").alias("total_count"),
                                                    F.col("last").alias("last_updated")))) \
            .otherwise(F.array(F.struct(F.lit("-U").alias("kind"), (F.col("n") - 1).alias("total_count"),
                                        F.col("prev_last").alias("last_updated")),
                               F.struct(F.lit("+U").alias("kind"), F.col("n").alias("total_count"),
                                        F.col("last").alias("last_updated"))))
    return scanned.select("id", "publish_time", "kafka_partition", "msg_offset",
                          F.explode(rows).alias("c")).select(
        "id", "c.kind", "c.total_count", "c.last_updated", "publish_time", "kafka_partition",
        "msg_offset")


def topic_name_count_windows(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Non-NULL names per id in tumbling windows of publish time."""
    a = topic_a(spark, folder).withColumn("_t", ntz_to_epoch_seconds("publish_time"))
    return win.tumbling(a, ["id"], "_t", size, [F.count("name").alias("name_count")])


def topic_values_from_offset(spark: SparkSession, folder: str, topic: str = "topic_a",
                             start: str | dict[int, int] = "earliest") -> DataFrame:
    return tp.values_from(messages(spark, folder), topic, start)


def warehouse_parsed(spark: SparkSession, folder: str):
    v = F.col("_v")
    fields = {"id": js.integer_field(v, "id", "bigint"), "name": js.string_field(v, "name"),
              "age": js.integer_field(v, "age", "int"), "ts": js.timestamp_text_field(v, "ts")}
    return tp.decode_objects(tp.of_topic(messages(spark, folder), "warehouse_feed"), fields,
                             MESSAGE_KEYS)


def topic_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the warehouse table holds after every batch of the feed is loaded once."""
    return warehouse_parsed(spark, folder).valid


def processing_time_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each message of every topic stamped with its processing time (one value per batch)."""
    return messages(spark, folder).withColumn("proc_time", F.current_timestamp())


# Independent formulations in DuckDB SQL over the same tables, used by the tests.
_USABLE_SQL = """
SELECT kafka_partition, msg_offset, publish_time,
       CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS INTEGER) END AS id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.age') AS INTEGER) END AS age
FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM topic_messages WHERE topic = '{topic}')
WHERE json_type(j) = 'OBJECT'
"""


def usable_sql(topic: str) -> str:
    return (f"SELECT * FROM ({_USABLE_SQL.format(topic=topic)}) WHERE id IS NOT NULL")


JOIN_UPSERT_SQL = f"""
WITH a AS (SELECT id, arg_max({{'v': name}}, (publish_time, kafka_partition, msg_offset)).v AS name
           FROM ({usable_sql('topic_a')}) GROUP BY id),
b AS (SELECT id, arg_max({{'v': age}}, (publish_time, kafka_partition, msg_offset)).v AS age
      FROM ({usable_sql('topic_b')}) GROUP BY id)
SELECT a.id AS idA, a.name, b.id AS idB, b.age, CAST(NULL AS TIMESTAMP) AS ts
FROM a LEFT JOIN b ON a.id = b.id"""

LEFT_JOIN_ALL_SQL = f"""
SELECT a.kafka_partition AS a_partition, a.msg_offset AS a_offset, a.id AS idA, a.name,
       b.kafka_partition AS b_partition, b.msg_offset AS b_offset, b.id AS idB, b.age
FROM ({usable_sql('topic_a')}) a LEFT JOIN ({usable_sql('topic_b')}) b ON a.id = b.id"""

COUNT_LAST_SEEN_SQL = f"""
SELECT id, count(*) AS total_count, max(publish_time) AS last_updated
FROM ({usable_sql('topic_a')}) GROUP BY id"""

NAME_COUNT_WINDOWS_SQL = f"""
SELECT id, time_bucket(INTERVAL 10 SECOND, publish_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, publish_time) + INTERVAL 10 SECOND AS window_end,
       count(name) AS name_count
FROM ({usable_sql('topic_a')}) GROUP BY 1, 2, 3"""

VALUES_FROM_OFFSET_SQL = """
SELECT kafka_partition, msg_offset, payload AS value FROM topic_messages WHERE topic = 'topic_a'"""

WAREHOUSE_SQL = """
SELECT kafka_partition, msg_offset,
       CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.age') AS INTEGER) END AS age,
       CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_STRPTIME(json_extract_string(j, '$.ts'), '%Y-%m-%d %H:%M:%S') END AS ts
FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM topic_messages WHERE topic = 'warehouse_feed')
WHERE json_type(j) = 'OBJECT'
"""

TOPIC_A_TABLE_SQL = """
SELECT kafka_partition, msg_offset,
       CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS INTEGER) END AS id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_STRPTIME(json_extract_string(j, '$.ts'), '%Y-%m-%d %H:%M:%S') END AS ts
FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM topic_messages WHERE topic = 'topic_a')
WHERE json_type(j) = 'OBJECT'
"""

USER_PROFILES_SQL = """
WITH m AS (SELECT publish_time, topic, kafka_partition, msg_offset, CAST(payload AS JSON) AS v
           FROM topic_messages WHERE json_valid(payload)),
u AS (SELECT * EXCLUDE v, 0 AS pos, v AS e FROM m WHERE json_type(v) = 'OBJECT'
      UNION ALL
      SELECT * EXCLUDE (v, i), i AS pos, json_extract(v, '$[' || i || ']') AS e
      FROM m, range(0, CAST(json_array_length(v) AS BIGINT)) r(i) WHERE json_type(v) = 'ARRAY'),
f AS (SELECT struct_pack(a := publish_time, b := topic, c := kafka_partition, d := msg_offset, e := pos) AS moment,
             publish_time,
             CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS id,
             CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
             CASE WHEN json_type(e, '$.age') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(e, '$.age') AS INTEGER) END AS age
      FROM u WHERE json_type(e) = 'OBJECT')
SELECT id, arg_max(name, moment) FILTER (name IS NOT NULL) AS name, arg_max(age, moment) FILTER (age IS NOT NULL) AS age,
       count(*) AS mentions, max(publish_time) AS last_seen
FROM f WHERE id IS NOT NULL GROUP BY id"""
