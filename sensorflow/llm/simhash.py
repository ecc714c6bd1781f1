"""Near-duplicate documents by SimHash: fingerprints that differ in at most three bits, found with vantage-point trees.

**Fingerprints.**  A text's ASCII letters are lower-cased and its words (split at ASCII white space) taken
in runs of three, repeats included.  Each run is hashed with XXH64.  A bit of the fingerprint is set if it is
set in over half of the hashes.

**Search.**  If two fingerprints differ in at most three bits, one of their halves differs in at most one, the margin.
So each half has a vantage-point tree: a node holds a vantage point and a radius, and sends the halves
within the radius to its inner shard and the others to its outer shard.  By the triangle inequality only
halves on the radius, or inside it by less than the margin, can have a partner in the outer shard, so these
boundary points are also sent there.  Every close pair then meets in a shard.  Shards are compared in numpy, block
against block, and report links that connect all they found, not all pairs.  The trees are fitted to a
bounded sample of fingerprints; it decides how even the shards are, not what is found.

Defined results: a text that is NULL or has no words has fingerprint zero, and is linked like any other.
Rows without ``doc_id`` take part in no group and keep a NULL component.  Rows that repeat a ``doc_id`` are
linked to each other.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components
from sensorflow.session import checkpointed, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: The trees are fitted to one fingerprint in ``SAMPLE_STEP``, but to so many at least and at most.
SAMPLE_STEP = 1000
SAMPLE_ROWS, MOST_SAMPLE_ROWS = 100_000, 1_000_000
SHARD_ROWS = 4096
BLOCK_ROWS = 16_384
_WORD_BLOCK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned number."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    ones, shingles = np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, shingles, _WORD_BLOCK):
        block = words[start : min(start + _WORD_BLOCK, shingles) + size - 1]
        joined = map(b" ".join, zip(*(block[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fp"])


class Node(NamedTuple):
    """A vantage point with its radius, or a shard if ``inner`` is None."""

    shard: int
    vantage: int = 0
    radius: int = 0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(halves: np.ndarray, weight: float, shard_rows: int, margin: int) -> Node:
    """A tree over 32-bit halves, each standing for ``weight`` rows, split until shards hold about ``shard_rows``.

    Halves up to ``margin`` bits apart are to meet in a shard.
    """
    rng, shards = np.random.default_rng(SEED), iter(range(1 << 62))

    def grow(points: np.ndarray) -> Node:
        if len(points) * weight <= shard_rows or len(points) < 16:
            return Node(next(shards))
        best = None
        for vantage in rng.choice(points, 8):
            at = np.bincount(np.bitwise_count(points ^ vantage), minlength=34).cumsum()
            # Comparisons that remain if halves up to each radius go in, and those beyond it, with the margin, go out.
            inner, outer = at[:33], len(points) - np.concatenate([np.zeros(margin, np.int64), at])[:33]
            cost = inner.astype(float) ** 2 + outer.astype(float) ** 2
            radius = int(cost.argmin())
            if best is None or cost[radius] < best[0]:
                best = (cost[radius], int(vantage), radius)
        cost, vantage, radius = best
        if cost > 0.9 * float(len(points)) ** 2:
            return Node(next(shards))
        distance = np.bitwise_count(points ^ np.uint32(vantage)).astype(int)
        return Node(-1, vantage, radius, grow(points[distance <= radius]), grow(points[distance + margin > radius]))

    return grow(halves)


def shards_of(tree: Node, halves: np.ndarray, margin: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that gets any of the halves, with their positions."""
    todo = [(tree, np.arange(len(halves)))]
    while todo:
        node, at = todo.pop()
        if node.inner is None:
            yield node.shard, at
            continue
        distance = np.bitwise_count(halves[at] ^ np.uint32(node.vantage)).astype(int)
        todo += [(n, a) for n, a in ((node.inner, at[distance <= node.radius]), (node.outer, at[distance + margin > node.radius])) if len(a)]


def _half(fps: np.ndarray, k: int) -> np.ndarray:
    return np.ascontiguousarray(fps.view(np.uint32).reshape(-1, 2)[:, k])


def _links(fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every group of fingerprints within ``max_bits`` of each other: each node to a smaller one."""
    order = np.argsort(nodes)
    fps, nodes = fps[order], nodes[order]
    rows = max(1, (1 << 22) // max(1, len(fps)))
    found = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(fps), rows):
        close = np.bitwise_count(fps[start : start + rows, None] ^ fps[None, : start + rows]) <= max_bits
        a, b = np.nonzero(np.tril(close, start - 1))
        # Both ends of a link go to the smallest neighbour, which they share: copies of a text don't make all pairs.
        _, first, own = np.unique(a, return_index=True, return_inverse=True)
        least = b[first][own]
        links = np.concatenate([np.stack([a + start, least], axis=1)[first], np.stack([b, least], axis=1)[b != least]])
        found.append(np.unique(links, axis=0))
    a, b = np.unique(np.concatenate(found), axis=0).T
    return nodes[a], nodes[b]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, sample_rows: int = SAMPLE_ROWS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` of ``prints`` within ``max_bits``, named by ``node``."""
    spark = prints.sparkSession
    ship_package(spark)
    rows = prints.count()
    sample_rows = min(max(sample_rows, rows // SAMPLE_STEP), MOST_SAMPLE_ROWS)
    sample = prints.select("fp").sample(min(1.0, sample_rows / max(1, rows)), seed=SEED).toPandas()["fp"].to_numpy(np.int64)
    trees = [build_tree(_half(sample, k), rows / max(1, len(sample)), shard_rows, max_bits // 2) for k in (0, 1)]
    trees = spark.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy()
            for k, tree in enumerate(trees.value):
                for shard, at in shards_of(tree, _half(fps, k), max_bits // 2):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), 2 * shard + k)), batch["fp"].take(pa.array(at)), batch["node"].take(pa.array(at))],
                        ["shard", "fp", "node"],
                    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _links(rows["fp"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy(np.int64), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    dealt = checkpointed(prints.select("fp", "node").mapInArrow(deal, "shard long, fp long, node long"))
    # A shard beyond the block size is cut into blocks by hash, and every two of its blocks are compared.
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = dealt.join(blocks, "shard").select("shard", "fp", "node", own.alias("own"), other.alias("other"))
    placed = placed.select("shard", "fp", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return placed.groupBy("shard", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint (hexadecimal) and the smallest ``doc_id`` it is linked to, directly or through others."""
    ship_package(docs.sparkSession)
    prints = checkpointed(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fp long"))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"))
    components = connected_components(near_links(distinct))
    named = distinct.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
