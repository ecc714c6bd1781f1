"""Exact and near copies against brute force over all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from sensorflow.llm import exact_dedup, simhash
from sensorflow.llm.components import connected_components
from tests.llm.rows import PROSE, TEXTS, documents


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_brute_force(spark):
    texts = TEXTS + [f"text {k % 7}" for k in range(60)]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts) + 1
    for k, text in enumerate(texts):
        same = [i for i, other in enumerate(texts) if _normal(other) == _normal(text)]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (same[0], len(same), k == same[0])
        assert got[k].text_sha256 == hashlib.sha256(_normal(text).encode()).hexdigest()
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_perfect_hash_gives_every_member_its_own_slot(size):
    digests = [hashlib.sha256(b"%d" % k).digest() for k in range(size)]
    levels = exact_dedup.build_hash(digests)
    assert sorted(exact_dedup.slots_of(levels, digests)) == list(range(size))
    strangers = exact_dedup.slots_of(levels, [hashlib.sha256(b"other %d" % k).digest() for k in range(50)])
    assert ((strangers >= -1) & (strangers < max(size, 1))).all()


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(ids, prints, bits=3):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            least = min(found[j] for j, b in zip(ids, prints) if (a ^ b).bit_count() <= bits)
            changed |= least < found[i]
            found[i] = min(found[i], least)
    return found


def test_near_copies_match_brute_force(spark):
    texts = TEXTS + [PROSE * 30 + f" {k}" for k in range(12)]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [_plain_fingerprint(text) for text in texts]
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert {k: got[k].component_id for k in range(len(texts))} == _components(range(len(texts)), prints)
    assert got[None].component_id is None
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 6])
def test_trees_lose_no_close_pair(spark, monkeypatch, bits):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for base in prints[:60]:  # chains of neighbours at one bit or more, and one dense group
        for _ in range(4):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, bits)))
            prints.append(base)
    prints += [prints[0] ^ 1 << b for b in range(64)]
    prints = list(dict.fromkeys(prints))
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 64)
    rows = [(int(np.uint64(p).astype(np.int64)), k) for k, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "fp long, node long"), bits, shard_rows=32)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in range(len(prints))} == _components(range(len(prints)), prints, bits)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(100)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 101)} | {201: 200}
