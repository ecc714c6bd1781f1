"""Encoding, token blocks and packing against the tokenizers library."""

import hashlib
import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.llm import bpe, packing, token_files
from sensorflow.llm.pieces import piece_encoder, plain_tokenizer
from tests.llm.rows import TEXTS, documents

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
# Made-up fragments around which cuts could go wrong.
PARTS = ["a", "The", "don't", "'s", "'ll", "'", " ", "  ", "\n", "\t", "%", ".", "1", "²", "é", "é", "Σ", "İ", "日", "\x1c", "\x85", "\xa0", "<|endoftext|>", "<|"]
_texts = st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(st.characters(exclude_categories=["Cs"]), max_size=20))


plain = lru_cache(plain_tokenizer)


def _ids(path, text):
    return np.array(plain(path).encode(text or "", add_special_tokens=False).ids, "<u4")


@settings(max_examples=400, deadline=None)
@given(_texts)
def test_cuts_never_change_the_ids(text):
    assert piece_encoder(BYTES, True).encode(text) == _ids(BYTES, text).tobytes()
    assert piece_encoder(WORDS, False).encode(text) == _ids(WORDS, text).tobytes()
    codec = bpe.codec(BYTES)
    assert codec.encode(text) == _ids(BYTES, text).tobytes()
    assert codec.decode(codec.encode(text)) == plain(BYTES).decode(_ids(BYTES, text).tolist(), skip_special_tokens=False)


def test_round_trip_of_documents(spark):
    got = {r.doc_id: r for r in bpe.encode_and_decode(documents(spark), BYTES).collect()}
    for k, text in enumerate(TEXTS):
        ids = _ids(BYTES, text)
        assert (got[k].n_tokens, got[k].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("steps", [[5], [1] * 700, [0, 3, 0, 0, 9], [10**9, 1, 10**6], [random.Random(5).randint(1, 4000) for _ in range(900)]])
def test_boundaries_are_exact(steps):
    values = np.cumsum(steps)
    coded = token_files.Boundaries.encode(values)
    assert coded.select(0, len(values)).tolist() == values.tolist()
    assert [int(coded.select(i)[0]) for i in range(len(values))] == values.tolist()
    assert coded.select(len(values) // 3, len(values) // 2).tolist() == values[len(values) // 3 :][: len(values) // 2].tolist()


def test_token_blocks_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    token_files.write_token_blocks(documents(spark).repartition(3), BYTES, f"{tmp_path}/blocks")
    got = token_files.read_token_blocks(spark, f"{tmp_path}/blocks").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *range(len(TEXTS))]
    start = 0
    for row, text in zip(got, ["no id", *TEXTS]):
        ids = np.append(_ids(BYTES, text), np.uint32(0)).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        if row.doc_id is not None:
            assert token_files.read_document(spark, f"{tmp_path}/blocks", row.doc_id).tolist() == ids.tolist()
    with pytest.raises(KeyError):
        token_files.read_document(spark, f"{tmp_path}/blocks", 10**6)
    token_files.write_token_blocks(documents(spark, []), BYTES, f"{tmp_path}/none")
    assert token_files.read_token_blocks(spark, f"{tmp_path}/none").count() == 0


def _filled(rows, room):
    """Checks that sequences are gapless and within ``room``; returns their number."""
    sequences = {}
    for sequence, offset, length in rows:
        sequences.setdefault(sequence, []).append((offset, length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= room
    return len(sequences)


def test_documents_are_packed_whole(spark):
    rows = packing.pack_documents(documents(spark).repartition(3), WORDS, 64).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for k, text in enumerate(TEXTS):
        ids = np.append(_ids(WORDS, text), np.uint32(0)).astype("<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            own, row = ids[start : start + 64], pieces.pop((k, piece))
            assert (row.start, row.length, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    assert [k for k, _ in pieces] == [None]
    _filled([(r.sequence_id, r.offset, r.length) for r in rows], 64)
    assert packing.pack_documents(documents(spark, []), WORDS).count() == 0


@pytest.mark.parametrize("low,high,waste", [(1, 2048, 0.02), (600, 1100, 0.1), (1, 100, 0.01), (2048, 2048, 0), (700, 700, 0.5)])
def test_plans_come_near_the_lower_bound(low, high, waste):
    lengths = np.random.default_rng(1).integers(low, high + 1, 20_000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    starts, runs = packing.best_plan(counts).lookup()
    rows = []
    for length, count in counts.items():
        rank = np.arange(count)
        run = runs[np.searchsorted(starts, (length << 48) + rank, side="right") - 1]
        nth = rank - run[:, 1]
        rows += zip((run[:, 2] + nth // run[:, 3]).tolist(), (run[:, 4] + nth % run[:, 3] * length).tolist(), [length] * count)
    assert len(rows) == len(lengths)
    assert _filled(rows, 2048) <= (1 + waste) * -(-lengths.sum() // 2048)
