"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared by their sets of shingles: runs of a few words.  Each band key of a plain
MinHash index needs hash functions of its own; here two small collections of
``SIDE`` half keys are computed, and every combination of a left and a right half
is the key of one table.  ``SIDE`` squared tables thus cost 2 * ``SIDE`` half keys.

Documents with equal sets are one class and go on as its smallest id.  The tables'
rows are sorted by key over all tasks, and under one key by further MinHash values,
so that the most similar documents stand side by side.  Neighbours become candidate
pairs: a key shared by many documents gives as many pairs as it has documents, and
over all tables a document meets those most like it.  Candidates are confirmed on
their full sets, and links are followed to connected components.  Where documents
crowd just below the least similarity, further candidates share a shingle that is rare there.

Each step of a few joins is saved before the next: the driver holds a query's whole plan
and starts all its shuffles at once, so its memory follows the largest step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.checkpoints import saved
from tidemill.llm.components import components
from tidemill.llm.lookup import slices, strings

SIDE = 9          # half keys on each side; two MinHash values make one
PERCENT = 80      # least similarity of linked documents
BYTES_AT_ONCE = 400_000
FEW = 64          # documents that may share a shingle and be paired by it
AT_ONCE = 1_024   # documents in each part of a crowd
COLUMNS = 4_096   # shingles counted at once when two parts are compared

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_RANDOM = np.random.default_rng(8).integers(1, 1 << 63, (2, 4 * SIDE), np.uint64) | np.uint64(1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    size = 1 << max(19, (size - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        pair = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps))
        _POWERS[size] = tuple(pair)
    return _POWERS[size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str], length: int = 2) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's set of shingles, runs of ``length`` words.

    Words are runs of other than ASCII white space, A-Z in lower case.  A text of fewer
    words gives all of them as one shingle, one without words nothing.
    """
    data = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    flat = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    power, inverse = _powers(len(flat) + 1)
    total = np.append(np.uint64(0), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * power[:len(flat)]))
    space = _SPACE[flat]
    change = np.flatnonzero(np.diff(np.append(True, space)))
    start, end = change[::2], change[1::2]
    words = _mixed((total[end] - total[start]) * inverse[start])
    runs = [words]  # by their number of words
    for more in range(1, length):
        runs.append(_mixed(runs[-1][:-1] * np.uint64(3) + words[more:]))
    ends = np.cumsum([len(d) + 1 for d in data])
    edges = np.searchsorted(start, [0, *ends]).tolist()
    for a, b in zip(edges, edges[1:], strict=False):
        size = min(length, b - a)
        yield np.unique(runs[size - 1][a:b - size + 1]) if size else words[:0]


def _signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text: ``size`` of its set, a 128-bit ``digest`` of it, and its ``lows``: 4 * SIDE MinHash values."""
    times, plus = _RANDOM[0][:, None], _RANDOM[1][:, None]
    for batch in batches:
        for part in slices(batch, ["text"], BYTES_AT_ONCE):
            sizes, digests, lows = [], [], []
            for hashes in shingle_hashes(strings(part["text"]), length):
                low = np.full(len(times), np.iinfo(np.uint64).max)
                for k in range(0, len(hashes), 4_096):
                    low = np.minimum(low, ((hashes[None, k:k + 4_096] ^ plus) * times).min(axis=1))
                sizes.append(len(hashes))
                digests.append(np.array([hashes.sum(), _mixed(hashes).sum()], np.uint64).tobytes())
                lows.append((low >> np.uint64(32)).astype(np.uint32).view(np.int32))
            offsets = np.arange(0, len(lows) + 1, dtype=np.int32) * (4 * SIDE)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(lows))], ["id", "size", "digest", "lows"])


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and table: the table's ``key``, where to stand under it (``near``), and the id.

    ``near`` packs a byte each of eight other MinHash values, a different choice per
    table.  Sorting by it puts documents side by side that agree in more than the key.
    """
    tables = np.arange(SIDE * SIDE, dtype=np.uint64)
    others = (np.arange(8) * 5 + np.arange(SIDE * SIDE)[:, None] * 7) % (4 * SIDE)
    for batch in batches:
        if not batch.num_rows:
            continue
        lows = batch["lows"].flatten().to_numpy().view(np.uint32).reshape(-1, 4 * SIDE)
        halves = _mixed(lows[:, ::2].astype(np.uint64) << np.uint64(32) | lows[:, 1::2])
        keys = _mixed((halves[:, :SIDE, None] * np.uint64(3) + halves[:, None, SIDE:]).reshape(len(lows), -1) + tables)
        near = np.ascontiguousarray(lows.astype(np.uint8)[:, others]).view(">i8").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64).ravel()), pa.array(near.ravel()),
             pa.array(np.repeat(batch["id"].to_numpy(), SIDE * SIDE))], ["key", "near", "id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose predecessor has the same key, with its id as ``before``.

    A task's first and last rows come without one: their neighbours may be in other tasks.
    """
    key, near, node = np.empty((3, 0), np.int64)

    def rows(at: np.ndarray, before: np.ndarray, known: bool) -> pa.RecordBatch:
        before = pa.array(before, mask=np.full(len(at), not known))
        return pa.RecordBatch.from_arrays([pa.array(x[at]) for x in (key, near, node)] + [before],
                                          ["key", "near", "id", "before"])

    for batch in batches:
        begins = not len(key)
        # the last row of the batch before stays to be compared with the first of this one
        key, near, node = (np.append(x[-1:], batch[c].to_numpy()) for x, c in ((key, "key"), (near, "near"), (node, "id")))
        if begins and len(key):
            yield rows(np.array([0]), node[:1], known=False)
        at = np.flatnonzero(key[1:] == key[:-1]) + 1
        yield rows(at, node[at - 1], known=True)
    if len(key):
        yield rows(np.array([-1]), node[-1:], known=False)


def _confirm(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Whether the full sets of shingles of two texts are similar enough (``linked``)."""

    def shingles(text: str) -> set:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        return set(zip(*(words[k:] for k in range(length)), strict=False)) or {tuple(words)}

    last, mine = None, set()
    for batch in batches:
        for part in slices(batch, ["text_a", "text_b"], BYTES_AT_ONCE):
            linked = []
            for a, b in zip(strings(part["text_a"]), strings(part["text_b"]), strict=True):
                if a != last:
                    last, mine = a, shingles(a)
                other = shingles(b)
                common = len(mine & other)
                linked.append(100 * common >= PERCENT * (len(mine) + len(other) - common))
            yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _compared(pairs: DataFrame, classes: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Of pairs ``a``, ``b`` those at all likely, with whether the full texts link them (``linked``)."""
    side = {c: classes.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"), F.col("lows").alias(f"lows_{c}"))
            for c in "ab"}
    # sizes too far apart rule a pair out, and so do MinHash values of which under half agree
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * PERCENT
    agree = F.size(F.filter(F.zip_with("lows_a", "lows_b", lambda x, y: x == y), lambda x: x))
    likely = (pairs.join(side["a"], "a").join(side["b"], "b").where(close & (agree >= 2 * SIDE)).select("a", "b"))
    text = {c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}
    return likely.join(text["a"], "a").join(text["b"], "b").mapInArrow(
        partial(_confirm, length=length), "a long, b long, linked boolean")


def _hashed(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``names`` and, in place of ``text``, the hashes of its set of shingles (``hashes``)."""
    for batch in batches:
        for part in slices(batch, ["text"], BYTES_AT_ONCE):
            sets = list(shingle_hashes(strings(part["text"]), length))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            hashes = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(part[name] for name in names), hashes], [*names, "hashes"])


def _links(rows: pa.Table) -> pa.Table:
    """Similar pairs ``a``, ``b`` of a document on the ``short`` side and one on the other, one for each two components."""
    rows = rows.combine_chunks().sort_by([("short", "descending")])
    ids, component = (rows[name].to_numpy() for name in ("id", "component"))
    sizes = pc.list_value_length(rows["hashes"]).to_numpy().astype(np.int64)
    middle = pc.sum(rows["short"]).as_py() or 0
    left, right = slice(0, middle), slice(middle, len(ids))
    owner = np.repeat(np.arange(len(ids)), sizes)

    _, column, times = np.unique(pc.list_flatten(rows["hashes"]).to_numpy(), return_inverse=True, return_counts=True)
    shared = times > 1  # a hash of one document only adds to no pair
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((middle, len(ids) - middle), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        at = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(ids), COLUMNS), np.float32)
        has[owner[at], column[at] - start] = 1
        common += has[left] @ has[right].T

    least = np.float32(PERCENT) * (sizes[left, None] + sizes[None, right])
    a, b = np.nonzero(((100 + PERCENT) * common >= least) & (component[left, None] != component[None, right]))
    b += middle
    ends = np.sort([component[a], component[b]], axis=0)
    first = np.unique(ends, axis=1, return_index=True)[1] if len(a) else a
    return pa.table({"a": ids[a[first]], "b": ids[b[first]]})


def _rarest(members: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The rarest shingles of each member of a crowd, by how many ``times`` they occur in the crowd.

    Two similar documents share a shingle among these few: one that is among the ``first``
    of the smaller set.  Shingles of one document only are left out, but keep their places.
    """
    sets = members.join(texts, "id").select("id", "component", "crowd", "text").mapInArrow(
        partial(_hashed, length=length, names=["id", "component", "crowd"]),
        "id long, component long, crowd long, hashes array<long>")
    times = F.count("*").over(Window.partitionBy("crowd", "hash"))
    shared = sets.select("id", "component", "crowd", F.size("hashes").alias("size"), F.explode("hashes").alias("hash")).select(
        "*", times.alias("times")).where("times > 1")
    own = Window.partitionBy("id")
    place = F.row_number().over(own.orderBy("times", "hash")) + F.col("size") - F.count("*").over(own)
    # a partner shares at least PERCENT percent of a set, and more than that if it is no smaller
    needed = F.expr(f"({PERCENT} * size + 99) div 100")
    by_smaller = F.expr(f"({2 * PERCENT} * size + {99 + PERCENT}) div {100 + PERCENT}")
    return shared.withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1).withColumn(
        "first", F.col("place") <= F.col("size") - by_smaller + 1).drop("place")


def _compared_by_parts(common: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links between documents of a crowd that hold little but what most of it holds (``short``) and all others."""
    of_crowd = common.groupBy("crowd").agg(
        F.count_if("short").alias("shorts"), F.count("*").alias("all"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("shorts > 0 AND low != high")
    parts = of_crowd.select("crowd", *[F.ceil(F.col(n) / AT_ONCE).cast("int").alias(n) for n in ("shorts", "all")])
    names = ["id", "component", "crowd", "short", "shorts", "all"]
    sets = common.join(parts, "crowd").join(texts, "id").select(*names, "text").mapInArrow(
        partial(_hashed, length=length, names=names),
        "id long, component long, crowd long, short boolean, shorts int, all int, hashes array<long>")

    def dealt(rows: DataFrame, own: str, other: str, short: bool) -> DataFrame:
        """Deal documents into the parts of one side, and send each part to all of the other side."""
        return rows.select("crowd", "id", "component", "hashes", F.lit(short).alias("short"),
                           F.pmod(F.hash("id"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    both = dealt(sets.where("short"), "shorts", "all", True).unionByName(dealt(sets, "all", "shorts", False))
    return both.groupBy("crowd", "shorts", "all").applyInArrow(_links, "a long, b long")


def _stars(linked: DataFrame) -> DataFrame:
    """Edges that join what is joined already, each node with its component: the quickest to follow again."""
    return linked.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _missed(tested: DataFrame, linked: DataFrame, classes: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links ``a``, ``b`` between components that lie in one crowd.

    Where many documents are almost alike, for instance by a long template, two that
    are similar enough need not have been neighbours under any key.  Those between
    them were, and were alike enough to be tested: tested pairs, linked or not, join
    such documents to a crowd.  Within it, similar documents share one of their rarest
    shingles, and those of at most ``FEW`` documents give the candidates.
    """
    near = _stars(linked).unionByName(tested.where("NOT linked").select("a", "b"))
    crowds = components(near).select(F.col("node").alias("id"), F.col("component").alias("crowd"))
    members = saved(crowds.join(linked, F.col("id") == F.col("node"), "left").select(
        "id", "crowd", F.coalesce("component", "id").alias("component")))
    mixed = members.groupBy("crowd").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = saved(mixed.where("low != high AND n > 2").select("crowd", "n"))  # of two documents the only pair was tested
    if mixed.isEmpty():
        return mixed.select(F.col("crowd").alias("a"), F.col("crowd").alias("b"))
    inside = members.join(mixed.select("crowd"), "crowd")
    texts = saved(texts.join(inside.select("id"), "id", "left_semi"))  # so that later joins move no other texts
    rarest = saved(_rarest(inside, texts, length))

    few = rarest.where(F.col("times") <= FEW)
    # sending all documents of a crowd to all of its parts can take less than sending two texts for each pair
    met = few.groupBy("crowd", "hash").agg((F.count_if("first") * (F.count("*") - 1)).alias("pairs"))
    dense = saved(met.groupBy("crowd").agg(F.sum("pairs").alias("pairs")).join(mixed, "crowd").where(
        F.col("pairs") > 2 * F.col("n") * F.ceil(F.col("n") / AT_ONCE)).select("crowd"))
    few = few.join(dense, "crowd", "left_anti")
    side = {c: rows.select("crowd", "hash", *[F.col(name).alias(f"{name}_{c}") for name in ("id", "size", "component")])
            for c, rows in (("a", few.where("first")), ("b", few))}
    pairs = saved(side["a"].join(side["b"], ["crowd", "hash"]).where(
        f"component_a != component_b AND size_a <= size_b AND {PERCENT} * size_b <= 100 * size_a").select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
    common = rarest.where(F.col("times") > FEW).groupBy("id", "component", "crowd").agg(F.max("first").alias("short"))
    by_parts = saved(common.join(dense, "crowd", "left_anti").unionByName(
        members.join(dense, "crowd").select("id", "component", "crowd", F.lit(True).alias("short"))))
    return saved(_compared(pairs, classes, texts, length).where("linked").select("a", "b")).unionByName(
        saved(_compared_by_parts(by_parts, texts, length)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 2) -> DataFrame:
    """Group documents whose sets of shingles, runs of ``length`` words, are at least ``PERCENT`` percent alike.

    One row per document: its id, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id it is linked with, directly or through others) and ``kept``
    (whether that is its own).  Null and empty texts and texts of white space have
    an empty set and are linked with nothing.  Ids are whole numbers.  Rows that repeat an
    id are kept or not together; one without an id is kept unless it equals one that has
    an id.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(partial(_signatures, length=length), "id long, size long, digest binary, lows array<int>"))
    classes = saved(signed.where("size > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("lows").alias("lows")))
    tables = classes.select("id", "lows").mapInArrow(_table_rows, "key long, near long, id long")
    order = ["key", "near", "id"]
    met = saved(tables.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(_neighbours, "key long, near long, id long, before long"))
    # where a key spans tasks, the last row of one task and the first of the next are neighbours too
    ends = met.where(F.col("before").isNull()).withColumn(
        "before", F.lag("id").over(Window.partitionBy("key").orderBy("near", "id")))
    pairs = saved(met.unionByName(ends).where(F.col("before") != F.col("id"))
                  .select(F.least("before", "id").alias("a"), F.greatest("before", "id").alias("b")).distinct())
    tested = saved(_compared(pairs, classes, texts, length))
    linked = components(tested.where("linked"))
    more = _missed(tested, linked, classes, texts, length)
    if not more.isEmpty():
        linked = components(_stars(linked).unionByName(more))
    of_class = classes.select("digest", F.col("id").alias("class")).join(
        linked, F.col("class") == F.col("node"), "left").select("digest", F.coalesce("component", "class").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(of_class, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), component.isNull()).alias("kept"))
