"""Searches against brute force, shard sizes, and preference pairs."""

import numpy as np
from pyspark.sql import functions as F

from tidemill.llm import vector_search
from tidemill.llm.binary_search import nearest_codes, sign_code
from tidemill.llm.preferences import format_preferences, rendered_turns
from tidemill.llm.sharding import mixed_shards
from tidemill.llm.vector_search import nearest


def vectors(spark, rows=400, size=24):
    """Random vectors with repeated ones, and some that can't be searched."""
    draw = np.random.default_rng(5)
    values = draw.normal(size=(rows, size)).astype(np.float32)
    values[100:160] = values[7]
    data = [(k, [float(x) for x in v], k) for k, v in enumerate(values)]
    data += [(900, None, 0), (920, [0.0] * size, 0), (940, [float("nan")] * size, 0), (960, [None] * size, 0), (980, [], 0)]
    return values.astype(float), spark.createDataFrame(data, "vec_id long, embedding array<float>, rank long")


def test_vectors_are_found_as_by_brute_force(spark):
    values, df = vectors(spark)
    rows = nearest(df, F.col("vec_id") % 20 == 0, k=70).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in rows} == set(range(0, 400, 20))
    for query in range(0, 400, 20):
        score = np.einsum("j,ij->i", values[query], values)
        order = [k for k in np.lexsort((np.arange(400), -score)) if k != query][:70]
        mine = [r for r in rows if r.query_id == query]
        assert [r.vec_id for r in mine] == order
        assert np.allclose([r.score for r in mine], score[order], atol=1e-12)
    assert nearest(df.limit(0), F.lit(True)).count() == 0
    assert nearest(df.where("vec_id < 3"), F.lit(True), k=20).count() == 6


def test_vectors_in_many_tiles_and_with_odd_ids(spark, monkeypatch):
    """Small blocks give the same result; rows without an id and repeated rows change nothing."""
    _, df = vectors(spark)
    once = nearest(df, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    more = df.union(df.where("vec_id < 50")).union(df.limit(9).withColumn("vec_id", F.lit(None).cast("long")))
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_NUMBERS", 24 * 6)
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK_NUMBERS", 24 * 50)
    monkeypatch.setattr(vector_search, "QUERIES_PER_MERGE", 8)
    assert nearest(more, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect() == once


def test_codes_are_found_as_by_brute_force(spark):
    values, df = vectors(spark)
    codes = df.where("vec_id < 901").withColumn("code", sign_code("embedding"))
    rows = nearest_codes(codes, F.col("vec_id") % 50 == 0, k=12).orderBy("query_id", "rank").collect()
    for query in range(0, 400, 50):
        away = ((values > 0) != (values[query] > 0)).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(400), away)) if k != query][:12]
        mine = [r for r in rows if r.query_id == query]
        assert [r.vec_id for r in mine] == order and [r.distance for r in mine] == away[order].tolist()
    assert nearest_codes(codes.limit(0), F.lit(True)).count() == 0


def test_shards_match_the_mixture(spark):
    df = spark.range(5003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(
        F.col("id") % 2 > 0, "small").alias("source"), F.lit("x").alias("shard"), F.lit(0).alias("place"))
    out = mixed_shards(df, 10).toPandas()
    assert sorted(out["doc_id"]) == list(range(5003))
    sizes = out.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["count"]).all()
    mixture = out.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert mixed_shards(df.limit(3), 10).count() == 3 and mixed_shards(df.limit(0), 10).count() == 0


def test_preference_pairs_share_one_prompt(spark):
    # made-up chat turns
    shared = [(0, "user", "Hi"), (1, "assistant", "Hello")]
    talks = {(1, "chosen"): [*shared, (2, "user", "Why?"), (3, "assistant", "Because.")],
             (1, "rejected"): [*shared, (2, "user", "Why?"), (3, "assistant", None), (3, "assistant", None)],
             (2, "chosen"): shared, (2, "rejected"): shared,
             (3, "chosen"): [*shared, (None, None, "More")], (3, "rejected"): shared}
    rows = [(pair, side, *turn, "x") for (pair, side), turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, part string")
    out = {}
    for r in rendered_turns(df).orderBy("pair_id", "part", "turn").collect():
        trained = None if r.trained_from is None else r.text[r.trained_from:]
        out.setdefault((r.pair_id, r.part), []).append((r.text, trained))
    hi, hello = "<|im_start|>user\nHi<|im_end|>\n", "<|im_start|>assistant\nHello<|im_end|>\n"
    prompt = [(hi, None), (hello, None)]
    assert out == {
        (1, "prompt"): [*prompt, ("<|im_start|>user\nWhy?<|im_end|>\n", None)],
        (1, "chosen"): [("<|im_start|>assistant\nBecause.<|im_end|>\n", "Because.<|im_end|>\n")],
        (1, "rejected"): [("<|im_start|>assistant\n<|im_end|>\n", "<|im_end|>\n")],
        (2, "prompt"): prompt, (3, "prompt"): prompt,
        (3, "chosen"): [("<|im_start|>user\nMore<|im_end|>\n", None)]}
    rows = {r.pair_id: r for r in format_preferences(df).collect()}
    assert sorted(rows) == [1, 2, 3]
    for (pair, part), turns in out.items():
        assert rows[pair][part] == "".join(text for text, _ in turns)
        if part != "prompt":
            spans = rows[pair][f"{part}_trained"]
            assert [rows[pair][part][s.start:s.end] for s in spans] == [trained for _, trained in turns if trained]
    assert rows[3].rejected == "" and rows[3].rejected_trained == []
    assert format_preferences(df.limit(0)).count() == 0


def test_preference_pairs_equal_a_plain_rendering(spark):
    """Made-up chat turns, drawn from so few that many pairs share some of them."""
    draw = np.random.default_rng(6)
    talks = {(pair, side): [(int(draw.integers(2)), int(draw.integers(3))) for _ in range(draw.integers(0, 6))]
             for pair in range(80) for side in ("chosen", "rejected")}
    rows = [(pair, side, turn, ("user", "assistant")[who], "x" * what)
            for (pair, side), turns in talks.items() for turn, (who, what) in enumerate(turns)]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string").repartition(4)
    write = lambda turns: "".join(f"<|im_start|>{('user', 'assistant')[who]}\n{'x' * what}<|im_end|>\n" for who, what in turns)
    got = {r.pair_id: r for r in format_preferences(df).collect()}
    for pair in range(80):
        a, b = talks[pair, "chosen"], talks[pair, "rejected"]
        shared = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        if a or b:
            assert (got[pair].prompt, got[pair].chosen, got[pair].rejected) == (write(a[:shared]), write(a[shared:]), write(b[shared:]))
            assert len(got[pair].chosen_trained) == sum(who for who, _ in a[shared:])
        else:
            assert pair not in got
