"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length decides how sequences are filled, so the
plan is made from a histogram with one entry per length, whatever the corpus.
For the longest pieces first, an index of length sums names one, two or three
other lengths that exactly fill the gap; such a combination is used as often as
its lengths are available.  What fits nowhere exactly goes best-fit: into the
smallest gap that takes it.  Pieces of one length are then numbered in parallel
and take their places in the plan by number.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidemill.llm.checkpoints import saved
from tidemill.llm.files import ship_file
from tidemill.llm.lookup import Remembered, slices, strings

REMEMBERED = 900_000  # distinct words a task keeps for all its texts
BYTES_AT_ONCE = 3_000_000


class LengthSums:
    """Finds up to three available lengths with a given sum.

    Lengths only ever run out, so a sum once found impossible stays so, and an
    entry whose lengths have run out is looked up anew.
    """

    def __init__(self, available: np.ndarray) -> None:
        self.available = available
        self.pair = np.zeros(len(available), np.int64)  # a length that makes the sum with one other
        lengths = np.flatnonzero(available)
        for a in lengths:
            sums = a + lengths[lengths <= a]
            self.pair[sums[sums < len(available)]] = a

    def _holds(self, *lengths: int) -> bool:
        return all(self.available[n] >= k for n, k in Counter(lengths).items())

    def two(self, total: int) -> tuple[int, ...]:
        a = int(self.pair[total])
        if a and not self._holds(a, total - a):
            part = self.available[:total] > 0
            both = np.flatnonzero(part & np.append(False, part[:0:-1]))
            both = both[(2 * both != total) | (self.available[both] > 1)]
            a = self.pair[total] = int(both[-1]) if len(both) else 0
        return (int(a), int(total - a)) if a else ()

    def find(self, total: int) -> tuple[int, ...]:
        if self.available[total]:
            return (total,)
        if pair := self.two(total):
            return pair
        for c in np.flatnonzero((self.available[1:total] > 0) & (self.pair[total - 1:0:-1] > 0))[::-1] + 1:
            self.available[c] -= 1
            pair = self.two(total - int(c))
            self.available[c] += 1
            if pair:
                return int(c), *pair
        return ()


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Decide where the pieces of each length go; ``counts[n]`` is how many have length n.

    The capacity is ``len(counts) - 1``.  Each row of the result places the pieces
    numbered ``first`` to ``until`` (exclusive) of one ``length``: ``each`` of them
    to a sequence, from ``sequence`` on, the first at ``offset``.
    """
    capacity = len(counts) - 1
    available, used = counts.astype(np.int64), np.zeros(capacity + 1, np.int64)
    rows, sequences = [], 0

    def place(length: int, bins: int, sequence: int, offset: int, each: int = 1) -> None:
        first = int(used[length])
        used[length] += bins * each
        rows.append((length, first, first + bins * each, sequence, each, offset))

    rest = np.zeros(capacity + 1, np.int64)
    sums = LengthSums(available)
    for length in range(capacity, 0, -1):
        while available[length]:
            available[length] -= 1
            filling = sums.find(capacity - length) if length < capacity else ()
            available[length] += 1
            if length < capacity and not filling:
                rest[length], available[length] = available[length], 0
                break
            chosen = (length, *filling)
            bins = min(int(available[n]) // k for n, k in Counter(chosen).items())
            offset = 0
            for n in chosen:
                place(n, bins, sequences, offset)
                available[n] -= bins
                offset += n
            sequences += bins
    gaps: list[tuple[int, int, int]] = []  # sorted: room left, first sequence, how many
    for length in range(capacity, 0, -1):
        while rest[length]:
            k = bisect.bisect_left(gaps, (length,))
            if k < len(gaps):
                room, sequence, bins = gaps.pop(k)
                each = min(room // length, max(1, int(rest[length]) // bins))
                taken = min(bins, int(rest[length]))
                if taken < bins:
                    bisect.insort(gaps, (room, sequence + taken, bins - taken))
            else:
                room, sequence, each = capacity, sequences, min(capacity // length, int(rest[length]))
                taken = int(rest[length]) // each
                sequences += taken
            place(length, taken, sequence, capacity - room, each)
            rest[length] -= taken * each
            if room - each * length:
                bisect.insort(gaps, (room - each * length, sequence, taken))
    return np.array(rows, np.int64).reshape(-1, 6)


class WordIds:
    """Ids of texts under a tokenizer whose tokens never reach over white space."""

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition.decode())
        # a comma or full stop after a word is a token of its own, so the word is looked up without it
        self.words = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,](?:[ \n\t]|$))|[^ \n\t]+").findall
        self.ids = Remembered(self._encode, REMEMBERED)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        for k in range(0, len(words), 2_000):
            for encoding in self.tokenizer.encode_batch_fast(words[k:k + 2_000], add_special_tokens=False):
                yield np.array(encoding.ids, "<u4").tobytes()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = list(map(self.words, texts))
        self.ids.learn(set().union(*split))
        known = self.ids.__getitem__
        return (b"".join(map(known, words)) for words in split)


@lru_cache(maxsize=2)
def _word_ids(definition: bytes) -> WordIds:
    return WordIds(definition)


def cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
               id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: id, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` and with ``keep_ids`` the ``ids`` as little-endian 32-bit integers.
    A null text counts as empty and gives one piece that holds ``end_id`` alone.
    """
    definition = ship_file(docs.sparkSession, tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    kind = StructType([docs.schema[id_col]]).add("piece", "integer").add("start", "long").add("length", "long")
    kind = kind.add("ids_crc32", "long").add("ids", "binary") if keep_ids else kind.add("ids_crc32", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(definition.value)
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:len(kind) - 1]
        for batch in batches:
            for part in slices(batch, [text_col], BYTES_AT_ONCE):
                origin, rows = [], []
                for at, ids in enumerate(encode(strings(part[text_col]))):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        data = ids[start:start + step]
                        origin.append(at)
                        rows.append((piece, start // 4, len(data) // 4, zlib.crc32(data), data)[:len(types)])
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part[id_col].take(pa.array(origin)), *columns], kind.names)

    return docs.select(id_col, text_col).mapInArrow(cut, kind)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, using few sequences.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns stay as
    they are.  Sequences are filled from 0 without gaps and hold at most
    ``capacity`` tokens.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
    pieces = saved(pieces.select(row).withColumns({
        "length": F.col("row.length").cast("long"), "salt": F.pmod(F.xxhash64("row"), F.lit(salts))}))
    groups = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # one row per length at most
        counts[length] = n
    plan = pd.DataFrame(plan_sequences(counts), columns=["length", "first", "until", "sequence", "each", "at"])
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("row")
    numbered = (pieces.withColumn("number", F.row_number().over(within) - 1)
                .join(before, ["length", "salt"])
                .withColumn("number", F.col("number") + F.col("before")))
    # the plan has a few rows per length and does not grow with the corpus
    places = F.broadcast(spark.createDataFrame(plan, "length long, first long, until long, sequence long, each long, at long"))
    number = F.col("number") - F.col("first")
    return (numbered.join(places, "length")
            .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("until")))
            .select("row.*", (F.col("sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + number % F.col("each") * F.col("length")).alias("offset")))
