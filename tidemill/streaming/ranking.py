"""Each day's most produced products, kept current from a snapshot and the change log after it.

Snapshot and log are two sources of one streaming query.  Its checkpoint records how far each
has been read, and every record keeps the log position of its last change, so it does not
matter which of a record's changes arrives first, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sinks.upsert import KeyedChanges
from tidemill.sources import cdc
from tidemill.streaming.cdc import LatestChanges, placed_changes, signed_rows

TOTALS = "records_date date, product_id int, sum_num bigint, records bigint"
RANKS = "records_date date, rank int, product_id int, sum_num bigint"


def ranked(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest totals of each day; of equal totals the smaller product comes first."""
    order = Window.partitionBy("records_date").orderBy(F.desc("sum_num"), "product_id")
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "records_date", "rank", "product_id", "sum_num")


def start_daily_top(spark: SparkSession, snapshot_dir: str, log_dir: str, target_root: str, checkpoint_dir: str,
                    k: int = 3, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``target_root/ranks`` current: one row per day and rank from 1 to ``k``.

    Rows read by the snapshot are taken from ``snapshot_dir`` and changes from ``log_dir``; both
    may be the same folder.  Totals of all products stay in ``target_root/totals``, so that a
    product returns when one above it falls.  A batch ranks only the days that it touches.
    """
    def envelopes(source_dir: str) -> DataFrame:
        return cdc.of_table(cdc.read_envelope_stream(spark, source_dir, cdc.YIELD_RECORD_DDL, max_files_per_trigger),
                            "plant_ops", "yield_records").where("after IS NOT NULL OR before IS NOT NULL")

    both = envelopes(snapshot_dir).where("op = 'r'").unionByName(envelopes(log_dir).where("op <> 'r'"))
    records = LatestChanges(spark, f"{checkpoint_dir}/records", cdc.YIELD_RECORD_DDL)
    totals = KeyedChanges(spark, f"{target_root}/totals", TOTALS, ["records_date", "product_id"])
    ranks = KeyedChanges(spark, f"{target_root}/ranks", RANKS, ["records_date", "rank"])

    def add_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy("records_date", "product_id").agg(F.sum("sum_num").alias("sum_num"), F.sum("records").alias("records"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = add_up(signed_rows(records.apply(batch, batch_id)).dropna(subset=["product_id", "num", "production_date"]).select(
            F.to_date("production_date").alias("records_date"), "product_id",
            (F.col("weight") * F.col("num").cast("bigint")).alias("sum_num"),
            F.col("weight").cast("bigint").alias("records"))).persist()
        try:
            totals.merge(batch_id, deltas, lambda current: add_up(current.unionByName(deltas)).where("records > 0"))
            days = deltas.select("records_date").distinct()
            new = ranked(totals.read(before=batch_id + 1).join(days, "records_date", "left_semi"), k)
            places = days.select("records_date", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
            ranks.write(places.join(new, ["records_date", "rank"], "left")
                        .withColumn("_delete", F.col("product_id").isNull()), batch_id)
        finally:
            deltas.unpersist()

    writer = (placed_changes(both).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_daily_top(spark: SparkSession, target_root: str) -> DataFrame:
    """``records_date, rank, product_id, sum_num`` as the stream has them so far."""
    return KeyedChanges(spark, f"{target_root}/ranks", RANKS, ["records_date", "rank"]).read()
