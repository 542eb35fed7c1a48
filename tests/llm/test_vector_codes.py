"""Vector codes against a plain k-means on whole numbers."""

import numpy as np
import pytest

from tidemill.llm.vector_codes import compress, decompress, learn_codebooks, nearest_entries


def plain(values, ids, parts, entries, rounds, scale):
    whole = np.floor(values * scale).astype(int).reshape(len(values), parts, -1)
    books = whole[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()

    def assign():
        away = ((whole[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        index, _ = assign()
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = whole[index[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    return books, *assign()


@pytest.mark.parametrize("rows", [5, 700])
def test_codes_match_plain_k_means(spark, rows):
    draw = np.random.default_rng(3)
    values = np.round(draw.normal(size=(rows, 12)), 1).astype(np.float32).astype(float)  # many ties
    values[rows // 2:rows // 2 + rows // 5] = values[0]
    ids = draw.permutation(rows)
    data = [(int(i), [float(x) for x in v], "x", i % 3 or None) for i, v in zip(ids.tolist(), values)]
    data += [(-1, None, "x", 1), (-2, [None] * 12, "x", 1), (-3, [float("inf")] * 12, "x", 1), (-4, [], "x", 1), (-5, [1.0] * 4, "x", 1)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, code string, v int").repartition(3)
    books = learn_codebooks(df, parts=4, entries=16, rounds=2)
    want, index, error = plain(values, ids, 4, 16, 2, 256)
    assert (books.entries == want).all()
    out = {r.vec_id: r for r in compress(df, books, keep=("v",)).collect()}
    assert sorted(out) == list(range(rows))
    for row, i in enumerate(ids.tolist()):
        assert list(out[i]["code"]) == index[row].tolist() and out[i].error == error[row] and out[i].v == (i % 3 or None)
    restored = decompress(compress(df, books), books).collect()
    for r in restored:
        row = ids.tolist().index(r.vec_id)
        assert abs(((np.array(r.vector) - values[row]) * 256) ** 2).sum() <= (np.sqrt(r.error) + np.sqrt(12)) ** 2


def test_search_equals_a_full_scan():
    draw = np.random.default_rng(4)
    for size, entries in ((1, 3), (4, 64), (9, 40)):
        parts, book = draw.integers(-6, 6, (500, size)), draw.integers(-6, 6, (entries, size))
        index, distance = nearest_entries(parts, book)
        away = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        assert (index == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_nothing_to_compress(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert learn_codebooks(none) is None and compress(none, None).count() == 0
    with pytest.raises(Exception, match="must lie within"):
        learn_codebooks(spark.createDataFrame([(1, [1e30] * 16)], "vec_id long, embedding array<float>"))
