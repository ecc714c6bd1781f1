"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table of ranges.  When a shard is
appended, each key stays or jumps to the new shard, so only the necessary fraction of rows moves.

Slots number the rows of a shard from 0 without gaps.  Each task counts its rows per shard, and the counts of
earlier tasks give its first slot, so no shard passes through one task.

Defined results: a NULL text has no bytes and the checksum of an empty one.  Rows without ``doc_id`` go to the shard
of key 0.  Rows that repeat a ``doc_id`` share its shard, in slots of their own.  Other columns are neither read nor
returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import checkpointed, ship_package

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
# The generator of Lamping and Veach's jump hash.
_FACTOR = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key."""
    state, shard, ahead = keys.astype(np.int64).view(np.uint64).copy(), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        shard[going] = ahead[going]
        state[going] = state[going] * _FACTOR + np.uint64(1)
        ahead[going] = ((shard[going] + 1) * (2.0**31 / ((state[going] >> np.uint64(33)).astype(float) + 1))).astype(np.int64)
        going = going[ahead[going] < shards]
    return shard


def _deal(shards: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch["doc_id"].fill_null(0).to_numpy()
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            nth = np.empty(len(shard), np.int64)
            nth[order] = np.arange(len(shard)) - np.repeat(counts.cumsum() - counts, counts) + np.repeat(seen, counts)
            seen += counts
            added = [pa.array(x.astype(np.int32)) for x in (shard, jump_hash(keys, shards + 1))]
            columns = [*batch.columns, *added, pa.array(np.full(len(keys), part)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "shard", "grown_shard", "part", "nth"])

    return deal


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and slot, with the shard it would have if one more were appended."""
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    schema = "doc_id long, size long, text_crc32 long, shard int, grown_shard int, part long, nth long"
    dealt = checkpointed(rows.mapInArrow(_deal(shards), schema))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    firsts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return dealt.join(firsts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("first") + F.col("nth")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes whole documents to one folder a shard (``shard=<n>``), in as many files as tasks had rows for it."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("int")
    def shard_of(keys):
        return keys.__class__(jump_hash(keys.fillna(0).to_numpy(np.int64), shards))

    docs.withColumn("shard", shard_of("doc_id")).write.partitionBy("shard").parquet(path)
