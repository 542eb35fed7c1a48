"""The trie against one built turn by turn in plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemill.llm import conversation_trie
from tidemill.llm.conversation_trie import prefix_trie


def plain(talks):
    """Every node's row, by its path."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, out = defaultdict(list), {}
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves = sum(out[c][5] for c in children[path]) or 1
        saved = (len(members[path]) - 1) * words + sum(out[c][6] for c in children[path])
        ends = ",".join(str(c) for c in sorted(members[path]) if len(talks[c]) == len(path))
        out[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("piece", [12, 2])
def test_trie_equals_a_plain_one(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 5)
    draw = random.Random(2)
    # made-up chat turns; the pairs of ("a", "bc") and ("ab", "c") must not be taken for one
    kinds = [("user", "Hi there"), ("user", ""), ("", "user"), ("a", "bc"), ("ab", "c"), ("bot", "x y  z\n")]
    talks = {conv: [draw.choice(kinds[:2] if depth < 3 else kinds) for depth in range(draw.choice([0, 1, 3, 4, 9, 37]))]
             for conv in range(60)}
    talks |= {conv: talks[7] for conv in range(1000, 1030)}
    rows = [(conv, turn, role or None, text or None, 0) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rows = [(conv, turn or None, *rest) for conv, turn, *rest in rows] + [(None, 1, "user", "x", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, pos int").repartition(5)
    ids = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    assert sorted(map(tuple, prefix_trie(df, ids).collect()), key=str) == plain(talks)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(3,), (3,), (12,), (None,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
