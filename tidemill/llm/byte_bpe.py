"""Byte-level BPE encoding and decoding of whole texts under a file of ranks.

A task replays the merges of the vocabulary over all distinct pre-tokens of its
share of the corpus at once: an inverted index leads from each merge to the
positions where its pair stands, merges are applied in rank order, and only the
neighbours of a merged pair are looked up again.  The ids of every pre-token are
kept, so later texts of the task only look them up.  Nothing is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.files import ship_file
from tidemill.llm.lookup import Remembered, in_portions
from tidemill.llm.merges import MergeTable, replay_merges

# how texts are cut before merging: contractions, words, numbers, signs, spaces
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode white space; no pre-token reaches from other text into it, so texts may be cut there
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
REMEMBERED = 800_000  # distinct stretches a task keeps for all its texts
BYTES_AT_ONCE = 24_000_000


class ByteCodec:
    """Encodes texts to ids and decodes ids to bytes.

    Texts are looked up by stretches: white space with the text up to the next.
    """

    def __init__(self, ranks_file: bytes) -> None:
        pairs = map(bytes.split, ranks_file.splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.table = MergeTable(self.ranks, {t: r for t, r in self.ranks.items() if len(t) > 1})
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.stretches = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+").findall
        self.pretokens = regex.compile(PRETOKENS).findall
        self.ids = Remembered(self._encode_stretches, REMEMBERED)

    def learn(self, texts: Iterable[str]) -> None:
        """Encode every stretch of the texts that has not been met before."""
        met: set[str] = set()
        for text in texts:
            met.update(self.stretches(text))
        self.ids.learn(met)

    def _encode_stretches(self, stretches: list[str]) -> Iterator[bytes]:
        split = list(map(self.pretokens, stretches))
        known = self._encode(set().union(*split)).__getitem__
        return (b"".join(map(known, words)) for words in split)

    def _encode(self, words: set[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of distinct pre-tokens; one that is a token itself is not split."""
        out, merged, raw = {}, [], []
        for word in words:
            if (whole := self.ranks.get(data := word.encode("utf-8", "surrogatepass"))) is not None:
                out[word] = whole.to_bytes(4, "little")
            else:
                merged.append(word)
                raw.append(data)
        if merged:
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            owner, ids = replay_merges(self.table, self.byte[np.frombuffer(b"".join(raw), np.uint8)], lengths)
            data = ids.astype("<u4").tobytes()
            ends = np.cumsum(np.bincount(owner, minlength=len(merged)) * 4).tolist()
            out.update((word, data[a:b]) for word, a, b in zip(merged, [0, *ends], ends, strict=False))
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text whose stretches have been learned."""
        return np.frombuffer(b"".join(map(self.ids.__getitem__, self.stretches(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(ranks_file: bytes) -> ByteCodec:
    return ByteCodec(ranks_file)


def encode(docs: DataFrame, ranks_file: str, text_col: str = "text", digests: bool = False) -> DataFrame:
    """Add ``encoded`` to each row: the ids of its text as a struct.

    Its fields are ``ids`` and ``decoded`` (the bytes that the ids give back), or
    with ``digests`` their number and SHA-256 sums: ``n_tokens``, ``ids_sha256`` (of
    little-endian 32-bit ids) and ``decoded_sha256``.  A null text encodes as the
    empty one.  All other columns stay, but for one already named ``encoded``.
    """
    ranks = ship_file(docs.sparkSession, ranks_file)
    kind = ("n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
            else "ids array<int>, decoded binary")

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)
        names = [field.split()[0] for field in kind.split(", ")]
        types = [pa.int64(), pa.string(), pa.string()] if digests else [pa.list_(pa.int32()), pa.binary()]
        for batch in batches:
            rows = []
            for part in in_portions(batch, BYTES_AT_ONCE):
                codec.learn(part)
                for text in part:
                    ids = codec.encode(text)
                    back = codec.decode(ids)
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest())
                                if digests else (ids.astype(np.int32), back))
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    return docs.withColumn("encoded", run(F.col(text_col)))
