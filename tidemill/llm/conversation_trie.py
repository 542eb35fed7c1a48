"""Trie of conversations: which turns many conversations begin with, and what sharing them saves.

The trie is built by halving, as van Emde Boas lays out a tree: every block of turns is cut
at half its depth into an upper part and the forest below it.  Blocks of 2, 4, 8, ... turns
are done one size after the other, all blocks and conversations at the same time, so a
conversation of n turns takes about log2(n) steps instead of n.

* On the way up in size, the prefix that ends at a cut is named, and its name goes in front
  of the names below the cut.  In the end, two turns have the same name if all turns up to
  them are alike: they are one node.
* Totals are grafted the other way: what a forest sums up is added to the turns above its
  cut.  A node's own value stands on its smallest conversation only, so adding up its
  conversations gives the total of its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.checkpoints import saved
from tidemill.operators.ranking import ordered_positions

# Up to 2 ** PIECE turns of a conversation stand together in a task; larger blocks meet by a join.
PIECE = 12
IDS_AT_ONCE = 4_096
WORD = "[^\\x20\\x09-\\x0D]+"


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _at_cut(turns: DataFrame, level: int, edge: Column, value: Column) -> DataFrame:
    """Add as ``cut`` the value of the one row at the edge of the cut in each row's block."""
    block = F.shiftright("pos", level + 1)
    if level < PIECE:
        together = Window.partitionBy("conv", F.shiftright("pos", PIECE), block)
        return turns.withColumn("cut", F.max(F.when(edge, value)).over(together))
    edges = turns.where(edge).select(F.col("conv").alias("of"), block.alias("block"), value.alias("cut"))
    return turns.drop("cut").join(edges, (F.col("conv") == F.col("of")) & (block == F.col("block")), "left").drop("of", "block")


def _named(turns: DataFrame, levels: int) -> DataFrame:
    """Name each turn for the whole prefix it ends, and add the name ``above`` of the one before."""
    turns = turns.withColumn("above", F.lit(None).cast("binary"))
    for level in range(levels):
        half = 1 << level
        place = F.col("pos").bitwiseAND(2 * half - 1)
        below = lambda name: _digest(F.concat("cut", name))
        turns = _at_cut(turns, level, place == half - 1, F.col("name")).withColumns({
            "name": F.when(place >= half, below("name")).otherwise(F.col("name")),
            "above": F.when(place == half, F.col("cut")).when(place > half, below("above")).otherwise(F.col("above"))})
    return turns.drop("cut")


def _grafted(turns: DataFrame, levels: int, totals: list[str]) -> DataFrame:
    """Turn each of ``totals`` into its sum over this turn and all later ones of the conversation."""
    for level in range(levels):
        half = 1 << level
        place = F.col("pos").bitwiseAND(2 * half - 1)
        turns = _at_cut(turns, level, place == half, F.struct(*totals)).withColumns({
            name: F.when((place < half) & F.col("cut").isNotNull(), F.col(name) + F.col(f"cut.{name}"))
            .otherwise(F.col(name)) for name in totals})
    return turns.drop("cut")


def _hashed_lists(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted list, which comes in pieces, in order."""
    node, digest = None, None

    def row(node: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"pos": [node[0]], "name": [node[1]], "ends": [digest.hexdigest()]})

    for batch in parts:
        pieces = zip(*[batch[name].to_pylist() for name in ("pos", "name", "ids")], strict=True)
        for key, group in groupby(pieces, key=lambda piece: piece[:2]):
            for _, _, ids in group:
                if key != node:
                    if node is not None:
                        yield row(node, digest)
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
    if node is not None:
        yield row(node, digest)


def _ends(turns: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each node, sorted and joined by commas."""
    last = turns.groupBy("conv").agg(F.max_by(F.struct("pos", "name"), "pos").alias("last"))
    ids = F.transform(F.sort_array(F.collect_list("conv")), lambda x: x.cast("string"))
    pieces = (last.select("conv", "last.*").groupBy("pos", "name", F.floor(F.col("conv") / IDS_AT_ONCE).alias("piece"))
              .agg(F.array_join(ids, ",").alias("ids")))
    return (pieces.repartition("name").sortWithinPartitions("name", "pos", "piece").select("pos", "name", "ids")
            .mapInArrow(_hashed_lists, "pos long, name binary, ends string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct beginning of conversations, given as ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the smallest of the node's conversations; ``depth``, its turns (0 for
    the root); ``parent_conv_id`` (null for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree; ``saved_tokens``, the words that need
    not be processed again because conversations share turns in its subtree; and
    ``ends_sha256``, a hash of the sorted ids of the conversations that end here.

    * The turn at ``depth`` of conversation ``conv_id`` is the node's last turn.
    * ``conversations`` may list further ids: those without turns end at the root.
    * A null role or text reads as empty.  Turns are sorted by ``turn``, nulls first, ties
      by content; a repeated row is a turn of its own.  Turns without an id take no part.
    * Without conversations there is no root.  Other columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = _digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), "turn", content.alias("name"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = ordered_positions(rows, "conv", ["turn", "name"]).select("conv", F.col("pos") + 1, "name", "words").toDF(
        "conv", "pos", "name", "words")
    ids = turns.select(F.col(id_col).cast("long").alias("conv"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv")))
    roots = ids.dropna().distinct().select("conv", F.lit(0).cast("long").alias("pos"), _digest(F.lit("")).alias("name"),
                                           F.lit(0).alias("words"))
    rows = saved(rows.unionByName(roots))
    levels = (rows.agg(F.max("pos")).first()[0] or 0).bit_length()

    rows = saved(_named(rows, levels))
    nodes = rows.groupBy("pos", "name").agg(F.min("conv").alias("conv"), F.min("above").alias("above"),
                                            ((F.count("*") - 1) * F.max("words")).alias("saved"))
    children = nodes.groupBy((F.col("pos") - 1).alias("pos"), F.col("above").alias("name")).agg(
        F.count("*").alias("children"))
    owned = nodes.join(children, ["pos", "name"], "left").select(
        "conv", "pos", "saved", F.coalesce("children", F.lit(0)).alias("children"))
    valued = rows.join(owned, ["conv", "pos"], "left").withColumns({
        "saved": F.coalesce("saved", F.lit(0)), "leaves": F.when(F.col("children") == 0, 1).otherwise(0).cast("long")})
    totals = _grafted(valued, levels, ["saved", "leaves"]).groupBy("pos", "name").agg(
        F.min("conv").alias("conv_id"), F.min("above").alias("above"), F.count("*").alias("n_convs"),
        F.max("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    totals = saved(totals)
    parents = totals.select((F.col("pos") + 1).alias("pos"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (totals.join(parents, ["pos", "above"], "left").join(_ends(rows), ["pos", "name"], "left")
            .select("conv_id", F.col("pos").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
