"""Near duplicates against brute force; languages and quality on texts held out; the pipeline."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemill.llm import components as components_module
from tidemill.llm import near_duplicates as module
from tidemill.llm import quality as quality_module
from tidemill.llm.checkpoints import saved
from tidemill.llm.components import components
from tidemill.llm.jobs import document_languages, document_quality
from tidemill.llm.language_id import language, learn_languages
from tidemill.llm.near_duplicates import near_duplicates
from tidemill.llm.quality import learn_quality, quality


def word_pairs(text):
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:], strict=False)) or frozenset(words)


def grouped(texts):
    """Smallest linked id of every document, comparing all with all."""
    sets = {k: word_pairs(text) for k, text in texts.items()}
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root, {k: len(s) for k, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    draw = np.random.default_rng(3)
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "one two", 7: "two one", 8: "é É"}
    for base in range(12):
        words = draw.integers(0, 5000, 200).astype(str)
        for changed in (0, 0, 2, 5, 8, 10, 12, 15, 20, 30, 60):  # some fall just short of the least similarity
            copy = words.copy()
            copy[draw.choice(200, changed, replace=False)] = "new"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame([(k, v, 0, "x") for k, v in texts.items()], "doc_id long, text string, size int, id string")
    expected, sizes = grouped(texts)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("template, common", [(200, 31), (134, 100), (98, 100), (260, 31)])
def test_near_duplicates_in_a_crowd_of_almost_similar_documents(spark, template, common):
    """Made-up texts that share a template, which makes most of them 0.76, 0.4, 0.33 or 0.81 alike."""
    texts = {}
    for k in range(1200):
        own = [f"own{k}_{i}" for i in range(common)]
        if k % 40 == 1:
            same = common * 8 // 31 if template == 200 else common * 9 // 10
            own[:same] = [f"own{k - 1}_{i}" for i in range(same)]
        texts[k] = " ".join([*own, *(f"template{i}" for i in range(template))])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    alike = template == 260
    assert found == {k: 0 if alike else k - 1 if k % 40 == 1 else k for k in texts}


def test_mostly_common_documents_of_a_crowd(spark, monkeypatch):
    """Made-up texts from few words, so that a crowd has hardly any rare shingle."""
    monkeypatch.setattr(module, "FEW", 3)
    monkeypatch.setattr(module, "AT_ONCE", 16)
    draw = np.random.default_rng(12)
    pieces = [" ".join(draw.integers(0, 900, 20).astype(str)) for _ in range(14)]
    texts = {k: " . ".join(pieces[i] for i in sorted(draw.choice(14, 11, replace=False))) for k in range(150)}
    expected, _ = grouped(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == expected


def test_pipeline_compares_documents_by_runs_of_five_words(spark):
    """Made-up texts: two with a twentieth of their words changed differ by runs of five, two with one changed do not."""
    words = [f"w{i}" for i in range(200)]
    texts = [words, [f"new{i}" if i % 20 == 10 else w for i, w in enumerate(words)], ["new", *words[1:]],
             ["a", "b", "c"], ["A", "b", "c"], ["a", "b"], []]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1, 3, 5, 6}
    assert {r.doc_id for r in near_duplicates(docs, length=2).where("kept").collect()} == {0, 3, 5, 6}


def test_documents_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None, "a b c d"), (None, "x y z"), (None, "x y z"), (4, "a b c d"), (4, "a b c d"), (7, "a b c d"), (None, None)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, copy int")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 3, 4, False), (None, 2, None, True), (None, 2, None, True), (4, 3, 4, True), (4, 3, 4, True),
                          (7, 3, 4, False), (None, 0, None, True)], key=str)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("doc_id IS NOT NULL").count() == 2 and kept.where("doc_id = 7").isEmpty()


def test_components_follow_long_paths(spark):
    path = spark.range(200).select((F.col("id") * 7 % 201).alias("a"), ((F.col("id") + 1) * 7 % 201).alias("b"))
    both = path.unionByName(spark.createDataFrame([(500, 501), (501, 500), (600, 600)], "a long, b long"))
    found = {r.node: r.component for r in components(both).collect()}
    assert found == {k: 0 for k in range(201)} | {500: 500, 501: 500}


def test_saved_steps_leave_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {file for disk in disks for file in Path(str(disk)).glob("*/shuffle_*")}

    before = shuffled()
    counts = saved(spark.range(1000).select((F.col("id") % 100).alias("k")).groupBy("k").count())
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:  # they are removed in the background
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.where("count = 10").count() == 100


def test_languages_of_texts_held_out(spark, tables, odd):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    models = learn_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    got = {r.doc_id: r.x for r in odd.select("doc_id", language("text", models, odd).alias("x")).collect()}
    assert [got[k].lang for k in range(3)] == ["und"] * 3 and all(0 <= x.score <= 1 for x in got.values())
    assert not got[0].accepted and not got[6].accepted
    none = learn_languages(odd.limit(0))
    assert {r[0].lang for r in odd.select(language("text", none, odd)).collect()} == {"und"}


def test_quality_of_texts_held_out(spark, tables, odd):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.8 * len(rows)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    classifier = learn_quality(docs, labels)
    scores = [r[0] for r in odd.select(quality("text", classifier, odd)).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    untaught = learn_quality(docs, labels.limit(0))
    assert {r[0] for r in odd.select(quality("text", untaught, odd)).collect()} == {0.5}


def test_stages_keep_columns_and_pack_what_is_left(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("value", F.lit(1)).withColumn("row", F.lit(2))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_near_duplicates_plan_few_shuffles_at_once(spark, monkeypatch):
    """The driver holds the whole plan of a step; the texts are made up and crowd below the least similarity."""
    shuffles = []

    def counted(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return saved(df)

    monkeypatch.setattr(module, "saved", counted)
    monkeypatch.setattr(components_module, "saved", counted)
    draw = np.random.default_rng(3)
    common = [f"w{i}" for i in range(100)]
    texts = [" ".join([*common, *(f"x{n}" for n in draw.integers(0, 40, 12))]) for _ in range(60)]
    near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert max(shuffles) <= 25, shuffles


def test_quality_holds_little_of_each_labelled_text(monkeypatch):
    """What the driver needs while it learns, for each further text of made-up words."""
    monkeypatch.setattr(quality_module, "EPOCHS", 1)
    draw = np.random.default_rng(4)
    texts = [" ".join(f"{n:x}" for n in draw.integers(0, 1 << 32, 300)) for _ in range(1000)]
    peaks = []
    for size in (200, 1000):
        tracemalloc.start()
        quality_module.fit(texts[:size], np.arange(size) % 2)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    characters = sum(map(len, texts[200:]))
    assert peaks[1] - peaks[0] < 10 * characters, (peaks, characters)
