"""Secrets in texts: known forms by pattern, and unknown ones by how random they look.

Passwords and tokens after a tell-tale name, access keys and long hexadecimal numbers are
found by their form.  Any other long run of letters and digits goes through a battery of
tests, under the narrowest encoding that its characters allow:

* Could it be random?  A chi-squared test of equal symbol frequencies, a runs test above
  and below the middle of the alphabet, and a test of the correlation between neighbours
  must all let it pass.
* Could it be ordinary writing?  Its symbols and its changes between small letters, capitals
  and digits are compared with those of all texts at hand.  Long runs give more evidence
  than short ones and are rarer, so the share of false discoveries is held down by
  Benjamini and Hochberg's rule for each class of lengths on its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.checkpoints import saved
from tidemill.llm.lookup import in_portions

BYTES_AT_ONCE = 2_000_000
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
RUN = re.compile("[A-Za-z0-9+/_=-]{20,}")  # holds every access key and hexadecimal number

SMALL, CAPITAL, DIGIT = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# narrowest first; numbers alone are too common to tell anything
ENCODINGS = [DIGIT + "abcdef", DIGIT + "ABCDEF", SMALL, CAPITAL, CAPITAL + "234567", DIGIT + SMALL, DIGIT + CAPITAL,
             CAPITAL + SMALL + DIGIT, CAPITAL + SMALL + DIGIT + "+/", CAPITAL + SMALL + DIGIT + "-_"]
SURE = 300  # evidence is held in tenths of a power of ten, up to this
SPAN = "array<struct<kind:int,start:int,end:int,length:int,evidence:int>>"


def _upper(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def could_be_random(ranks: np.ndarray, size: int, doubt: float = 0.01) -> bool:
    """Whether symbols, given by their place in an alphabet of ``size``, pass all three tests."""
    n = len(ranks)
    chi = ((np.bincount(ranks, minlength=size) - n / size) ** 2).sum() * size / n
    free = size - 1
    # Wilson and Hilferty's normal form of the chi-squared distribution
    uneven = _upper(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = ranks >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    expected = 2 * a * b / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + np.count_nonzero(high[1:] != high[:-1])
    away = ranks - ranks.mean()
    serial = (away[1:] * away[:-1]).sum() / max((away**2).sum(), 1e-9) * math.sqrt(n)
    chances = uneven, 2 * _upper(abs(runs - expected) / spread), 2 * _upper(abs(serial))
    return min(chances) * len(chances) >= doubt


class Writing:
    """What ordinary writing looks like: how often each byte occurs, and how often the
    kind of character changes between two neighbouring letters or digits."""

    def __init__(self, counts: np.ndarray, changes: float) -> None:
        self.counts, self.changes = counts, changes

    def evidence_against(self, run: str, alphabet: str) -> int:
        """How unlikely writing gives so even symbols and so many changes, as -10 log10."""
        n, size = len(run), len(alphabet)
        share = self.counts[list(alphabet.encode())] + 1.0
        share /= share.sum()
        two, three = (share**2).sum(), (share**3).sum()
        pairs = sum(c * (c - 1) for c in np.unique(list(run), return_counts=True)[1].tolist())
        spread = 2 * n * (n - 1) * (two + 2 * (n - 2) * three - (2 * n - 3) * two**2)
        even = _upper((n * (n - 1) * two - pairs) / math.sqrt(max(spread, 1e-9)))
        seen = sum(_kind(a) != _kind(b) for a, b in zip(run, run[1:]))
        mean = (n - 1) * self.changes
        # Chernoff's bound of a Poisson tail
        mixed = 1.0 if seen <= mean else math.exp(seen - mean - seen * math.log(seen / mean))
        both = max(even * mixed, 1e-300)
        return min(SURE, int(-10 * math.log10(both * (1 - math.log(both)))))  # Fisher's rule for two tests


def _kind(character: str) -> int:
    return character.islower() + 2 * character.isupper() + 3 * character.isdigit()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each byte in a task's texts; 256: pairs of letters or digits, 257: changes among them."""
    total, kind = np.zeros(258, np.int64), np.zeros(256, np.int8)
    for number, letters in enumerate((SMALL, CAPITAL, DIGIT), 1):
        kind[list(letters.encode())] = number
    for batch in batches:
        for texts in in_portions(batch["text"], BYTES_AT_ONCE):
            data = np.frombuffer("\n".join(texts).encode(), np.uint8)
            total[:256] += np.bincount(data, minlength=256)
            a, b = kind[data[:-1]], kind[data[1:]]
            inside = (a > 0) & (b > 0)
            total[256] += np.count_nonzero(inside)
            total[257] += np.count_nonzero(inside & (a != b))
    yield pa.RecordBatch.from_pydict({"what": np.arange(258), "n": total})


def _writing(docs: DataFrame, text_col: str) -> Writing:
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_counts, "what long, n long").groupBy("what").agg(
        F.sum("n").alias("n"))
    total = np.zeros(258)
    for row in counts.collect():  # at most 258 rows
        total[row.what] = row.n
    return Writing(total[:256], (total[257] + 1) / (total[256] + 100))


def spans(text: str, writing: Writing) -> list[tuple[int, int, int, int, int]]:
    """Kind, start, end, class of length and evidence of all spans, the latter for random runs only."""
    found = [(0, *m.span(), 0, 0) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    runs = list(RUN.finditer(text))
    for kind, form in ((1, ACCESS_KEY), (2, HEX)):
        found += [(kind, *m.span(), 0, 0) for run in runs for m in form.finditer(text, *run.span())]
    known = list(found)
    for run in runs:
        start, end = run.span()
        word = run[0].rstrip("=")
        end = start + len(word)
        alphabet = next((a for a in ENCODINGS if not set(word) - set(a)), None)
        if any(s < end and start < e for _, s, e, _, _ in known) or len(word) < 20 or alphabet is None or word.isdigit():
            continue
        place = np.zeros(256, np.int64)
        place[list(alphabet.encode())] = np.arange(len(alphabet))
        ranks = place[np.frombuffer(word.encode(), np.uint8)]
        evidence = writing.evidence_against(word, alphabet) if could_be_random(ranks, len(alphabet)) else 0
        found.append((3, start, end, len(word).bit_length(), evidence))
    return sorted(found, key=lambda span: (span[1], span[0]))


def _needed(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """Least evidence that a random run of each class of lengths needs, by Benjamini and Hochberg."""
    tested = scanned.select(F.explode("spans").alias("s")).where("s.kind = 3").groupBy("s.length", "s.evidence").count()
    by_length: dict[int, dict[int, int]] = {}
    for row in tested.collect():  # at most SURE + 1 rows for each doubling of the length
        by_length.setdefault(row.length, {})[row.evidence] = row["count"]
    needed = {}
    for length, counts in by_length.items():
        total, reached = sum(counts.values()), 0
        for evidence in sorted(counts, reverse=True):
            reached += counts[evidence]
            if total * 10 ** (-evidence / 10) <= false_share * reached:
                needed[length] = evidence
    return needed


def find_secrets(docs: DataFrame, false_share: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``secrets`` of every row: ``kind``, ``start`` and ``end`` by start, then kind.

    Positions count characters, the end excluded.  Kinds are 'assign' (a name such as
    password or token with its value), 'access' (access key), 'hex' (24 or more hexadecimal
    digits) and 'random'; spans of the last kind overlap no other.  About ``false_share``
    of the random ones may be ordinary writing.  Null and empty texts have no secrets,
    repeated rows are searched each, and other columns are not read.
    """
    writing = _writing(docs, text_col)

    @F.arrow_udf(SPAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = ("kind", "start", "end", "length", "evidence")
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in fields]))
        for batch in batches:
            yield pa.array([[dict(zip(fields, span)) for span in spans(text, writing)]
                            for part in in_portions(batch, BYTES_AT_ONCE) for text in part], kind)

    scanned = saved(docs.select(id_col, scan(F.col(text_col)).alias("spans")))
    needed = _needed(scanned, false_share)

    def kept(span: Column) -> Column:
        sure = F.lit(False)
        for length, evidence in needed.items():
            sure = sure | ((span["length"] == length) & (span["evidence"] >= evidence))
        return (span["kind"] < 3) | sure

    names = F.array(*map(F.lit, KINDS))
    return scanned.select(id_col, F.transform(F.filter("spans", kept), lambda span: F.struct(
        F.get(names, span["kind"]).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))).alias("secrets"))
