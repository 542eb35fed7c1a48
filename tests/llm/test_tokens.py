"""Token counts, byte-level ids and packing against the tokenizers' own libraries."""

import base64
import hashlib
import zlib

import numpy as np
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemill.llm.byte_bpe import PRETOKENS, encode
from tidemill.llm.merges import MergeTable, merge_by_sequence, replay_merges
from tidemill.llm.packing import cut_pieces, pack, plan_sequences
from tidemill.llm.token_counts import count_tokens


def one_by_one(table, symbols):
    """Merge the leftmost pair of lowest rank until none is left."""
    symbols = list(symbols)
    while len(symbols) > 1:
        pairs = table.pairs(np.array(symbols[:-1]), np.array(symbols[1:]))
        k = int(table.rank[pairs].argmin())
        if table.token[pairs[k]] < 0:
            break
        symbols[k:k + 2] = [int(table.token[pairs[k]])]
    return symbols


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("abc", min_size=2, max_size=4), max_size=14, unique=True),
       st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=6), st.integers(1, 4))
def test_both_ways_of_merging_follow_the_ranks(longer, words, ties):
    ids = {piece: k for k, piece in enumerate(["a", "b", "c", *longer])}
    table = MergeTable(ids, {piece: k // ties for k, piece in enumerate(longer)})
    symbols = np.array([ids[c] for word in words for c in word])
    lengths = np.array([len(word) for word in words])
    expected = [one_by_one(table, [ids[c] for c in word]) for word in words]
    for merge in (merge_by_sequence, replay_merges):
        owner, left = merge(table, symbols, lengths)
        assert [left[owner == k].tolist() for k in range(len(words))] == expected


def test_counts_match_the_library(odd, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = count_tokens(odd, model, limit=100).orderBy("doc_id").collect()
    texts = [r.text or "" for r in odd.orderBy("doc_id").collect()]
    assert [r.n_tokens for r in rows] == [len(library.encode(text)) for text in texts]
    assert [r.n_bytes for r in rows] == [len(text.encode()) for text in texts]
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert count_tokens(odd.limit(0), model).count() == 0


def test_ids_match_the_library_and_decode_to_the_text(odd, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
    full = encode(odd, path).orderBy("doc_id").collect()
    short = encode(odd, path, digests=True).orderBy("doc_id").collect()
    for row, digest in zip(full, short, strict=True):
        ids = library.encode_ordinary(row.text or "")
        assert row.encoded.ids == ids and bytes(row.encoded.decoded) == (row.text or "").encode()
        assert digest.encoded.n_tokens == len(ids)
        assert digest.encoded.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=40))
def test_plans_place_every_piece_once_without_gaps(counts):
    counts = np.array([0, *counts])
    filled, placed = {}, np.zeros(len(counts), int)
    for length, first, until, sequence, each, offset in plan_sequences(counts).tolist():
        for n in range(until - first):
            filled.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
            placed[length] += 1
    assert (placed == counts).all()
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end < len(counts)


def test_packed_documents_hold_all_ids(odd, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = pack(cut_pieces(odd, path, 512, keep_ids=True), 512).orderBy("doc_id", "piece").collect()
    for doc in odd.collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        mine = [r for r in rows if r.doc_id == doc.doc_id]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in mine), "<u4").tolist() == ids
        assert [r.start for r in mine] == list(range(0, len(ids), 512))
        assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in mine)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 512) + 1
    assert pack(cut_pieces(odd.limit(0), path)).count() == 0
