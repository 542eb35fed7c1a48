"""Exact nearest neighbours of binary codes by multi-index hashing.

A code of 64 bits is cut into segments, each with an index of its own.  Two codes
that differ in d bits differ in at most d / segments bits in one of the segments,
so looking up all segment values within radius r finds every code closer than
segments * (r + 1) bits.  Radii grow one bit per round, and a query is finished as
soon as its kth distance found lies within what is covered.

Rows with equal codes stand behind one index entry, of which only the smallest ids
can ever be among the k nearest, so a code shared by many rows costs no more than
another.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.checkpoints import saved

BITS = 64


def sign_code(vector: Column | str) -> Column:
    """64-bit code of a vector: bit i tells whether component i is above 0.

    Null gives null, and missing or null components count as 0.  A vector with more than
    64 components is an error: project it to 64 first.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.when(F.size(vector) > BITS, F.raise_error(F.lit(f"a code has {BITS} bits, one for each component"))).otherwise(vector)
    signs = F.transform(whole, lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(F.reverse(signs), F.expr("0L"), lambda code, sign: F.shiftleft(code, 1).bitwiseOR(sign))
    return F.when(vector.isNotNull(), code)


def _segments(code: Column, parts: list[tuple[int, int]]) -> list[Column]:
    return [F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << width) - 1).cast("long")) for start, width in parts]


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                  code_col: str = "code") -> DataFrame:
    """Each query's ``k`` nearest other rows by Hamming distance between 64-bit codes.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``distance``, ties in order
    of id; fewer rows where the table holds no more.  Queries are the rows of
    ``codes`` where ``is_query`` holds; ids are unique.  Rows without a code take no
    part, and other columns are not read.
    """
    rows = codes.where(F.col(code_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code"), F.coalesce(is_query, F.lit(False)).alias("q"))
    asking = rows.where("q").select(F.col("id").alias("query_id"), F.col("code").alias("asked"))
    wanted = k + 1  # the query itself is among its nearest
    smallest = Window.partitionBy("code").orderBy("id")
    entries = (rows.select("code", "id").withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= wanted)
               .groupBy("code").agg(F.collect_list("id").alias("ids")))
    entries = saved(entries)
    # about eight codes share a segment value: looking a value up costs more than comparing a code
    count = round(BITS / max(4.0, math.log2(entries.count() / 8 + 1)))
    edges = [BITS * j // count for j in range(count + 1)]
    parts = [(a, b - a) for a, b in pairwise(edges)]

    def by_segment(df: DataFrame, code: str) -> DataFrame:
        values = F.array(*_segments(F.col(code), parts))
        return df.select("*", F.posexplode(values).alias("segment", "value"))

    index = saved(by_segment(entries, "code"))
    open_ = asking.select("asked").distinct().withColumn("within", F.lit(BITS))
    best = None
    for radius in range(max(width for _, width in parts) + 1):
        # segments searched to this radius cover `count * radius - 1` bits and one more each
        short = F.col("within") - (count * radius - 1)
        open_ = open_.where(short > 0)
        if radius and open_.isEmpty():
            break
        masks = F.lit([sum(1 << b for b in bits) for bits in combinations(range(max(w for _, w in parts)), radius)])
        masks = masks.cast("array<long>")
        widths = F.element_at(F.lit([w for _, w in parts]), F.col("segment") + 1)
        probes = (by_segment(open_, "asked").where(F.col("segment") < short)
                  .select("asked", "within", "segment", "value", F.explode(masks).alias("mask"))
                  .where(F.col("mask") < F.pow(F.lit(2), widths))
                  .withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask"))
        away = [F.bit_count(x) for x in _segments(F.col("asked").bitwiseXOR(F.col("code")), parts)]
        # a code is taken where a search that widens segment after segment meets it first
        first = reduce(lambda a, b: a & b, [
            (x > radius) | ((x == radius) & (F.col("p.segment") <= j)) for j, x in enumerate(away)])
        distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))
        met = (probes.alias("p").join(index.alias("i"), (F.col("p.segment") == F.col("i.segment"))
                                      & (F.col("p.value") == F.col("i.value"))
                                      & (distance <= F.col("within")) & first)
               .select("asked", distance.alias("distance"), F.explode("ids").alias("id")))
        nearest = Window.partitionBy("asked").orderBy("distance", "id")
        best = saved((met if best is None else best.unionByName(met))
                     .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= wanted).drop("n"))
        reached = best.groupBy("asked").agg(F.count("*").alias("n"), F.max("distance").alias("distance"))
        open_ = open_.drop("within").join(reached, "asked", "left").select(
            "asked", F.when(F.col("n") == wanted, F.col("distance")).otherwise(BITS).alias("within"))
        open_ = saved(open_)
    lists = best.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asking.join(lists, "asked").select("query_id", F.posexplode(others).alias("n", "x"))
            .select("query_id", (F.col("n") + 1).alias("rank"), F.col("x.id").alias("vec_id"), F.col("x.distance").cast("int").alias("distance")))
