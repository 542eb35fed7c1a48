"""Secrets by form against plain patterns, and random runs among ordinary words."""

import random
import re
import string

import numpy as np

from tidemill.llm.secret_scan import could_be_random, find_secrets

# made-up credentials
FORMS = ["password: hunter22", "PASSWD='abc'", 'Api_Key" = "a.b-c_d=+/" x', "token=short token = longer1", "ſecret: 123456",
         "AKIA" + "A1B2C3D4" * 2, "xAKIA" + "Z" * 15, "AKIAAKIA" + "Q7" * 9, "0123456789abcdef01234567", "deadbeef" * 2 + "Z",
         "é secret   :   " + "f" * 30, None, "", "=" * 50, "token" + " " * 5000, "A" * 400_000]


def plain(text):
    found = []
    name = "|".join("".join(f"[{c.lower()}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token"))
    assigned = rf"""({name}|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, form, group, least in (("assign", assigned, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
        found += [(kind, *m.span()) for m in re.finditer(form, text or "") if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_known_forms(spark):
    rows = [(k, text, 1, "x") for k, text in enumerate([*FORMS, " ".join(t for t in FORMS if t)])]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int, secrets string")
    for row in find_secrets(df).collect():
        assert [tuple(s) for s in row.secrets if s.kind != "random"] == plain(rows[row.doc_id][1])
    assert find_secrets(df.limit(0)).count() == 0


def test_random_runs_are_told_from_words(spark):
    draw = random.Random(9)
    syllables = ["er", "heit", "ung", "ver", "an", "the", "tion", "ing", "be", "ste", "ra", "con", "lo", "mi"]
    word = lambda parts: "".join(draw.choice(syllables) for _ in range(parts))
    texts, planted = [], {}
    for k in range(600):
        words = [word(draw.randint(1, 4)) for _ in range(60)] + [word(9), "_".join(word(2) for _ in range(5)),
                                                                 word(3) + word(3).title() + word(3).title(), "2024-10-12" * 2]
        if k % 20 == 0:  # made-up keys
            planted[k] = "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(40))
            words.insert(5, planted[k])
        texts.append((k, " ".join(words)))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][1][s.start:s.end] for s in r.secrets] for r in find_secrets(df).collect()}
    caught = sum(found[k] == [key] for k, key in planted.items())
    assert caught >= 0.9 * len(planted)
    assert sum(len(found[k]) for k in found if k not in planted) <= 1


def test_random_symbols_pass_the_battery():
    draw = np.random.default_rng(1)
    for size, length in ((16, 30), (62, 40), (26, 64)):
        passed = sum(could_be_random(draw.integers(0, size, length), size) for _ in range(1000))
        assert passed > 960
    assert not could_be_random(np.arange(64) % 16, 16) and not could_be_random(np.repeat(np.arange(16), 4), 16)
