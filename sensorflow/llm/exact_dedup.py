"""Exact deduplication of a delivery of documents against a history, by a minimal perfect hash.

The history's distinct digests are split into buckets.  Each bucket gets a minimal perfect hash: a
function that sends its n digests to the slots 0 to n-1 without a collision, at about three bits a
digest.  A slot holds the full digest, the winner (the document that stays) and the number of copies.
A digest of the delivery is looked up in its bucket's hash and its bytes are compared with the slot.
If they agree it repeats the history; if not, it is new, and new digests are grouped by themselves.

Defined results:

- NULL text counts as empty.  Texts are equal when they agree after each run of ASCII white space has
  become one space.  White space at the ends is not trimmed.
- Of equal texts the smallest ``doc_id`` stays.  Rows that repeat a ``doc_id`` are one document and share
  its fate.  A row without ``doc_id`` counts in its group but wins only if no row of the group has one.
- Other columns are neither read nor returned.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpointed, ship_package

DIGESTS_PER_BUCKET = 8192
# The hash's first level has this many places a digest; the digests that share a place go on to the next level.
PLACES_PER_DIGEST = 1.5
_INDEX = "bucket long, places array<binary>, digests binary, winners array<long>, copies array<long>"
_GROUP = "digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.unhex(F.sha2(spaced, 256))


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest goes on a level: 64 bits of it, mixed with the level."""
    mixed = (words[:, level % 3 + 1] ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def build_hash(digests: list[bytes]) -> list[np.ndarray]:
    """The levels of a minimal perfect hash over distinct digests: True where exactly one digest went."""
    rest, levels = _words(digests), []
    while len(rest):
        size = int(len(rest) * PLACES_PER_DIGEST) + 1
        at = _places(rest, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        rest = rest[~alone[at]]
    return levels


def slots_of(levels: list[np.ndarray], digests: list[bytes]) -> np.ndarray:
    """The slot of each digest, or -1 for some of those that the hash was not built for."""
    words = _words(digests)
    slots, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for k, alone in enumerate(levels):
        at = _places(words[left], k, len(alone))
        found = alone[at]
        slots[left[found]] = before + np.cumsum(alone)[at[found]] - 1
        left, before = left[~found], before + int(alone.sum())
    return slots


def _index_bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    digests = list(map(bytes, rows["digest"]))
    levels = build_hash(digests)
    order = np.argsort(slots_of(levels, digests))
    return pd.DataFrame(
        {
            "bucket": [key[0]],
            "places": [[np.packbits(x).tobytes() + (-len(x) % 8).to_bytes(1, "little") for x in levels]],
            "digests": [b"".join(digests[i] for i in order)],
            "winners": [rows["keep_id"].astype("Int64").iloc[order].astype(object).where(lambda x: x.notna(), None).tolist()],
            "copies": [rows["group_size"].iloc[order].tolist()],
        }
    )


def _look_up(key: tuple, index: pd.DataFrame, delivery: pd.DataFrame) -> pd.DataFrame:
    """All groups of one bucket: the history's with what the delivery adds, then the new ones."""
    if index.empty:
        return delivery[["digest", "keep_id", "group_size"]]
    held = index.iloc[0]
    known = [held["digests"][i : i + 32] for i in range(0, len(held["digests"]), 32)]
    old = pd.DataFrame({"digest": known, "keep_id": pd.array(held["winners"], "Int64"), "group_size": np.array(held["copies"], np.int64)})
    if delivery.empty:
        return old
    levels = [np.unpackbits(np.frombuffer(x[:-1], np.uint8))[: (len(x) - 1) * 8 - x[-1]].astype(bool) for x in held["places"]]
    asked = list(map(bytes, delivery["digest"]))
    slots = slots_of(levels, asked)
    member = np.array([s >= 0 and known[s] == d for s, d in zip(slots, asked)])
    hits = delivery[member].set_index(slots[member])
    old.loc[hits.index, "group_size"] += hits["group_size"]
    old.loc[hits.index, "keep_id"] = pd.concat([old.loc[hits.index, "keep_id"], hits["keep_id"].astype("Int64")], axis=1).min(axis=1)
    return pd.concat([old, delivery.loc[~member, ["digest", "keep_id", "group_size"]].astype({"keep_id": "Int64"})])


def _distinct(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def history_index(history: DataFrame, buckets: int) -> DataFrame:
    """The perfect-hash index over the distinct digests of ``history`` (``doc_id``, ``digest``): one row a bucket."""
    ship_package(history.sparkSession)
    return _bucketed(_distinct(history), buckets).groupBy("bucket").applyInPandas(_index_bucket, _INDEX)


def duplicate_groups(index: DataFrame, delivery: DataFrame, buckets: int) -> DataFrame:
    """Every distinct digest of the history and the delivery, with the document that stays and the number of copies."""
    ship_package(delivery.sparkSession)
    asked = _bucketed(_distinct(delivery), buckets).groupBy("bucket")
    return index.groupBy("bucket").cogroup(asked).applyInPandas(_look_up, _GROUP)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the document that stays for its text, the number of copies and whether it stays.

    The lower half of the id range is the history, the upper half the delivery that is checked against it.
    """
    digests = checkpointed(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    size = digests.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    buckets = size[0] // DIGESTS_PER_BUCKET + 1
    is_history = F.coalesce(F.col("doc_id") <= F.lit(((size[1] or 0) + (size[2] or 0)) // 2), F.lit(True))
    groups = duplicate_groups(history_index(digests.where(is_history), buckets), digests.where(~is_history), buckets)
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
