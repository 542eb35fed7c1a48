"""Running value counts whose entries expire, for keys of any size.

Row by row per key, entries whose last write is ``ttl`` or more behind the row's time
are dropped, then the row's value gains 1.  Whether an entry is alive depends on every
row since its last write, so a plain window would need all of a key's rows in one
task.  Each key's arrival order is cut into blocks instead:

1. every block is summed up on its own: what it leaves behind, and what it does to
   entries that it may find (``_summaries``);
2. the summaries of one key, one row a block, are chained into the entries that each
   block starts with (``_starting_entries``);
3. every block is read again, from its starting entries (``_running_counts``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import LongType, MapType, StructType

from tidemill.operators.scan import seq_block

# Arrival positions a block.  A block is read by one task, which writes a map a row.
BLOCK_SPAN = 1 << 18
# Map entries in one batch of results.
BATCH_ENTRIES = 1 << 20


class _Entries:
    """Live counts and last write times of one key."""

    def __init__(self, ttl: int):
        self.ttl = ttl
        self.counts: dict = {}
        self.written: dict = {}
        self.oldest = None  # no entry was last written before this time

    def put(self, value, count: int, time: int) -> None:
        self.counts[value] = count
        self.written[value] = time
        self.oldest = time if self.oldest is None else min(self.oldest, time)

    def expire(self, time: int) -> list:
        """Drop the entries that a row of this time finds expired, and return their values."""
        if self.oldest is None or time - self.oldest < self.ttl:
            return []
        gone = [value for value, last in self.written.items() if time - last >= self.ttl]
        for value in gone:
            del self.counts[value], self.written[value]
        self.oldest = min(self.written.values(), default=None)
        return gone

    def add(self, value, time: int) -> None:
        self.put(value, self.counts.get(value, 0) + 1, time)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _summaries(ttl: int, schema: pa.Schema):
    """Per key and block: its largest time, and per value written in it the largest time up
    to the first write, whether the entry lasted from there to the end, and what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, block), rows in groupby(_rows(batches), itemgetter(0, 1)):
            entries, largest, first, lasting = _Entries(ttl), None, {}, set()
            for _, _, value, time in rows:
                largest = time if largest is None else max(largest, time)
                lasting.difference_update(entries.expire(time))
                if value not in first:
                    first[value] = largest
                    lasting.add(value)
                entries.add(value, time)
            written = [{"value": value, "reached": reached, "lasting": value in lasting,
                        "count": entries.counts.get(value, 0), "time": entries.written.get(value)}
                       for value, reached in first.items()]
            yield pa.RecordBatch.from_pylist(
                [{"_key": key, "_block": block, "largest": largest, "written": written}], schema)

    return run


def _starting_entries(ttl: int, schema: pa.Schema):
    """Per key and block, the entries alive after all earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, blocks in groupby(_rows(batches), itemgetter(0)):
            alive: dict = {}
            for _, block, largest, written in blocks:
                if alive:
                    yield pa.RecordBatch.from_pylist(
                        [{"_key": key, "_block": block, "_value": value, "_time": time, "_count": count}
                         for value, (count, time) in alive.items()], schema)
                after = {value: entry for value, entry in alive.items() if largest - entry[1] < ttl}
                for item in written:
                    value, count = item["value"], item["count"]
                    after.pop(value, None)
                    if item["lasting"] and value in alive and item["reached"] - alive[value][1] < ttl:
                        count += alive[value][0]
                    if count:
                        after[value] = (count, item["time"])
                alive = after

    return run


def _running_counts(ttl: int, row_type: pa.DataType, map_type: pa.MapType):
    """The counts after each row.  A block's starting entries come before its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, entries = None, _Entries(ttl)
        for batch in batches:
            kept, offsets, values, counts = [], [0], [], []

            def result() -> pa.RecordBatch:
                maps = pa.MapArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(values, map_type.key_type),
                    pa.array(counts, map_type.item_type))
                rows = batch.column("_row").take(pa.array(kept, pa.int64())).cast(row_type)
                return pa.RecordBatch.from_arrays([rows, maps], ["_row", "_counts"])

            columns = [batch.column(name).to_pylist()
                       for name in ("_key", "_block", "_value", "_time", "_count")]
            for position, (key, block, value, time, count) in enumerate(zip(*columns)):
                if (key, block) != place:
                    place, entries = (key, block), _Entries(ttl)
                if count is not None:
                    entries.put(value, count, time)
                    continue
                entries.expire(time)
                entries.add(value, time)
                kept.append(position)
                values.extend(entries.counts)
                counts.extend(entries.counts.values())
                offsets.append(len(values))
                if len(values) >= BATCH_ENTRIES:
                    yield result()
                    kept, offsets, values, counts = [], [0], [], []
            if kept:
                yield result()

    return run


def expiring_value_counts(df: DataFrame, key: str, value: str, ts: str, ttl: int, seq: str = "seq",
                          name: str = "counts", span: int = BLOCK_SPAN) -> DataFrame:
    """Add a map from each value to its running count, where an entry expires ``ttl`` after
    its last write.

    Rows follow ``seq``; ``ts`` may go back and forth by any amount.  A NULL key is a group
    of its own; ``value`` and ``ts`` must not be NULL.
    """
    value_type = df.schema[value].dataType.simpleString()
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("_key"), seq_block(seq, span).alias("_block"),
                     F.col(value).alias("_value"), F.col(ts).cast("bigint").alias("_time"),
                     F.col(seq).alias("_seq"), F.struct(*df.columns).alias("_row"))

    def arrow(ddl: str) -> pa.Schema:
        return to_arrow_schema(StructType.fromDDL(ddl))

    summary = (f"_key {key_type}, _block bigint, largest bigint, written array<struct<"
               f"value:{value_type},reached:bigint,lasting:boolean,count:bigint,time:bigint>>")
    summaries = (rows.repartition("_key", "_block").sortWithinPartitions("_key", "_block", "_seq")
                 .select("_key", "_block", "_value", "_time")
                 .mapInArrow(_summaries(ttl, arrow(summary)), summary))
    start = f"_key {key_type}, _block bigint, _value {value_type}, _time bigint, _count bigint"
    starts = (summaries.repartition("_key").sortWithinPartitions("_key", "_block")
              .mapInArrow(_starting_entries(ttl, arrow(start)), start))

    out = (StructType().add("_row", rows.schema["_row"].dataType)
           .add("_counts", MapType(df.schema[value].dataType, LongType())))
    counted = (rows.unionByName(starts, allowMissingColumns=True)
               .repartition("_key", "_block")
               .sortWithinPartitions("_key", "_block", F.col("_count").isNull(), "_seq")
               .mapInArrow(_running_counts(ttl, to_arrow_type(out["_row"].dataType),
                                           to_arrow_type(out["_counts"].dataType)), out))
    return counted.select("_row.*", F.col("_counts").alias(name))
