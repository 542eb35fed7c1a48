import os
import tempfile

import pytest

from oracle import assert_same, duck
from tidemill.plans import words as q

CASES = [
    (q.word_count, q.WORD_COUNT_SQL),
    (q.running_word_count, q.RUNNING_WORD_COUNT_SQL),
    (q.tokenize_lines, q.TOKENIZE_SQL),
    (q.line_offsets, q.LINE_OFFSETS_SQL),
    (q.count_lines, q.COUNT_LINES_SQL),
    (q.file_inventory, q.FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_word_job_matches_duckdb(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def test_running_word_map_is_one_entry(spark, sf01):
    counts = {(r.path, r.line_no, r.pos): (r.word, r.count_so_far)
              for r in q.running_word_count(spark, sf01).collect()}
    for r in q.running_word_map(spark, sf01).collect():
        word, c = counts[(r.path, r.line_no, r.pos)]
        assert r.state == {word: c}


def test_crlf_offsets(spark):
    from tidemill.sources.textfiles import lines_with_offsets
    # Five CRLF lines; offsets count the two ending bytes of each.
    content = "hello world\r\nhi there\r\nhello\r\nyes no ok\r\nend\r\n".encode()
    df = spark.createDataFrame([("f", content)], "path string, content binary")
    got = [(r.line_no, r.byte_offset, r.line) for r in lines_with_offsets(df).collect()]
    assert [o for _, o, _ in got] == [0, 13, 23, 30, 41]
    assert got[0][2] == "hello world"
    empty = spark.createDataFrame([("e", b""), ("n", b"a\n\nb")], "path string, content binary")
    assert sorted((r.path, r.line) for r in lines_with_offsets(empty).collect()) == [
        ("n", ""), ("n", "a"), ("n", "b")]


def test_heavy_hitters_bounds(spark, sf01):
    exact = dict(duck(sf01).sql(q.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    k = 100
    got = {r.word: r.est_count for r in q.approx_word_heavy_hitters(spark, sf01, k).collect()}
    assert len(got) <= k
    for w, f in exact.items():
        if f * k >= total:
            assert w in got
    for w, est in got.items():
        assert exact[w] * 2 * k >= total
        assert exact[w] - total / (2 * k) <= est <= exact[w]


def test_write_word_count_lines(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemill-test-"), "wc")
    counts = q.word_count(spark, sf001)
    q.write_word_count(counts, out)
    lines = spark.read.text(out).collect()
    parsed = {}
    for r in lines:
        word, n = r.value.rsplit("\t", 1)
        parsed[word] = int(n)
    assert parsed == {r.word: r["count"] for r in counts.collect()}
    with pytest.raises(Exception):
        q.write_word_count(counts, out)


def test_read_lines_and_from_rows(spark, tmp_path):
    from tidemill.sources.lines import from_rows, read_lines
    folder = tmp_path / "in"
    (folder / "sub").mkdir(parents=True)
    (folder / "a.txt").write_text("hello java\nhello word\n", encoding="utf-8")
    (folder / "sub" / "b.txt").write_text("hello C++", encoding="utf-8")
    df = spark.read.option("recursiveFileLookup", "true").text(str(folder))
    assert df.count() == 3
    lines = read_lines(spark, str(folder / "a.txt"), min_partitions=2)
    assert sorted(r.line for r in lines.collect()) == ["hello java", "hello word"]
    assert lines.rdd.getNumPartitions() >= 2
    rows = from_rows(spark, [("a", 1), ("b", 2)], "name string, age int", partitions=2)
    assert rows.rdd.getNumPartitions() == 2 and rows.count() == 2


def test_word_count_from_folder_equals_table(spark, sf001, tmp_path):
    # Land the text_files table as real files, then count from the folder.
    rows = spark.read.parquet(os.path.join(sf001, "text_files.parquet")).collect()
    for r in rows:
        target = tmp_path / r.path.removeprefix("file:/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r.content))
    got = {r.word: r["count"] for r in q.word_count_folder(spark, str(tmp_path)).collect()}
    want = {r.word: r["count"] for r in q.word_count(spark, sf001).collect()}
    assert got == want
