"""Token counts of whole texts under a sentencepiece BPE vocabulary.

Each task cuts its texts into pre-tokens (a run of spaces with what follows it)
and keeps the count of every distinct pre-token it has met.  New pre-tokens are
held together as one ragged numpy array; in each step every one of them applies
its own lowest-ranked pair, all at the same time, until none can merge.  What is
left are its tokens.  Nothing is shuffled and texts are never cut short.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.files import ship_file
from tidemill.llm.lookup import Remembered, in_portions
from tidemill.llm.merges import MergeTable, merge_by_sequence, replay_merges

SPACE = "▁"  # how the vocabulary writes a space
LONG = 2_000      # symbols; longer pre-tokens are merged through the inverted index
REMEMBERED = 1_000_000  # distinct pre-tokens a task keeps for all its texts
BYTES_AT_ONCE = 2_000_000
UNKNOWN = (1 << 31) - 2  # symbol of characters outside the vocabulary; it never merges


class PieceCounter:
    """Counts the tokens of texts; holds the vocabulary and the pre-tokens met so far."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        special = [i for i in range(p.get_piece_size()) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i)]
        normal = np.setdiff1d(np.arange(p.get_piece_size()), special).tolist()
        ids = {p.id_to_piece(i): i for i in normal}
        scores = {piece: p.get_score(i) for piece, i in ids.items()}
        order = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        singles = {piece for piece in ids if len(piece) == 1}
        if len(special) < 256 or any(SPACE in piece.lstrip(SPACE) for piece in ids) or set("".join(ids)) - singles:
            raise ValueError("needs byte fallback, entries within words, and every character as an entry")
        self.table = MergeTable(ids, {piece: order[score] for piece, score in scores.items()})
        self.symbol = np.full(0x110000, UNKNOWN, np.int32)
        self.symbol[[ord(c) for c in singles]] = [ids[c] for c in singles]
        # an unknown character becomes one token per UTF-8 byte
        self.extra = np.searchsorted([0x80, 0x800, 0x10000], np.arange(0x110000), "right")
        self.extra[self.symbol != UNKNOWN] = 0
        longer = "".join(piece for piece in ids if len(piece) > 1)
        alone = "".join(c for c in "\n\t\r" if c not in longer)
        self.pretoken = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else "")).findall
        self.counts = Remembered(self._count, REMEMBERED)

    def _count(self, words: list[str]) -> list[int]:
        """Tokens of each distinct pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        out = np.zeros(len(words), np.int64)
        for merge, chosen in ((merge_by_sequence, lengths <= LONG), (replay_merges, lengths > LONG)):
            if not chosen.any():
                continue
            at, mine = np.flatnonzero(chosen), np.repeat(chosen, lengths)
            owner, _ = merge(self.table, self.symbol[points[mine]], lengths[at])
            out[at] = np.bincount(owner, minlength=len(at))
        return (out + np.add.reduceat(self.extra[points], np.cumsum(lengths) - lengths)).tolist()

    def __call__(self, texts: Iterable[str]) -> list[int]:
        normalize = self.processor.normalize
        split = [self.pretoken(normalize(text)) for text in texts]
        self.counts.learn(set().union(*split))
        known = self.counts.__getitem__
        return [sum(map(known, words)) for words in split]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_count(df: DataFrame, text: Column | str, model_file: str) -> Column:
    """Number of tokens of ``text`` under the sentencepiece BPE model in ``model_file``.

    The count equals the length of the library's encoding without begin or end
    tokens.  Null and empty texts have 0 tokens.
    """
    model = ship_file(df.sparkSession, model_file)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model.value)
        for batch in batches:
            yield pa.array([n for part in in_portions(batch, BYTES_AT_ONCE) for n in counter(part)], pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    Other columns of ``docs`` are not read.  A null text counts as empty; repeated
    rows are counted each; an empty table gives an empty result.
    """
    counted = docs.select(
        id_col,
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs, text_col, model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
