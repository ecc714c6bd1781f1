"""Finds phrases whose words stand together far more often than by chance, language by language.

Phrases are counted by the partitioning scheme of Savasere, Omiecinski and Navathe.  The documents are dealt to a few shards.  Each
shard is mined completely, at a support lowered in proportion: a phrase that occurs often enough overall must do so in one shard at least.  The
phrases frequent in any shard are the candidates, and a second pass counts these exactly over all texts.  The first pass handles phrases as
64-bit hashes; two phrases with equal hashes could only add a candidate, and their counts stay apart.

Defined results: a NULL text counts as empty, and a NULL language as ``und``.  Documents with equal ids or texts count
one by one.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.word_hashes import KEY, Words, byte_set, joined, key_range, look_up, text_slices, write_range
from sensorflow.session import checkpointed, new_run_dir, ship_package

#: More shards lower the support at which each is mined, and so let more rare phrases through to the second pass.
SHARDS = 4
#: A range of keys holds the phrases of about this many bytes of text.
RANGE_BYTES = 1 << 23
#: Phrases that a task gathers before it adds them up.
GATHERED = 1 << 20
#: Rows of one language that are ranked together first.
RANKED_ROWS = 100_000
BREAKS = byte_set(".,;:!?\n\v\f\r")
GAPS = BREAKS | byte_set(" \t")
FOUND = np.dtype("u1")
COUNT = np.dtype("<u4")


def _phrases(words: Words, langs: list[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words: the keys of all phrases within pieces, and the places of their first words."""
    own = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], KEY)
    pieces = np.cumsum(BREAKS[np.frombuffer(words.data, np.uint8)], dtype=np.int32)[words.starts]
    at, keys = np.arange(len(words.hashes)), own[words.text]
    for length in range(longest):
        inside = at + length < len(pieces)
        at, keys = at[inside], keys[inside]
        together = pieces[at] == pieces[at + length]
        at, keys = at[together], keys[together]
        keys = joined(keys, words.hashes[at + length])
        yield keys, at


def _added_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their numbers, or with the sums of ``counts``.  Without these, ``keys`` are sorted in place."""
    if counts is None:
        keys.sort()
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    firsts = np.flatnonzero(new)
    if counts is None:
        return keys[firsts], np.diff(firsts, append=len(keys))
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def _blocks(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` from each cut to the next, without a copy."""
    ends = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _mine(longest: int, shards: int, bits: int):
    def dealt(gathered: list[np.ndarray]) -> pa.RecordBatch:
        together = np.concatenate(gathered)
        gathered.clear()
        keys, counts = _added_up(together)
        del together
        numbers = key_range(keys, bits)
        cuts = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId() % shards] * (len(cuts) - 1), pa.int64()),
            "range": pa.array(numbers[cuts[:-1]], pa.int64()),
            "keys": _blocks(keys, cuts),
            "counts": _blocks(counts.astype(COUNT), cuts),
        })

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for texts, langs in text_slices(batches, "lang"):
            for keys, _ in _phrases(Words(texts, GAPS), langs, longest):
                gathered.append(keys)
                size += len(keys)
            if size >= GATHERED:
                yield dealt(gathered)
                size = 0
        if size:
            yield dealt(gathered)

    return mine


def _joined_blocks(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(block.as_buffer(), kind) for block in column])


def _frequent(support: int):
    """The phrases of one shard, in one range of keys, that occur at least ``support`` times in it."""

    def frequent(table: pa.Table) -> pa.Table:
        keys, counts = _added_up(_joined_blocks(table["keys"], KEY), _joined_blocks(table["counts"], COUNT).astype(np.int64))
        return pa.table({"range": table["range"][:1], "keys": pa.array([keys[counts >= support].tobytes()], pa.binary())})

    return frequent


def _united(root: str):
    """Stores the phrases of one range that are frequent in any shard."""

    def united(table: pa.Table) -> pa.Table:
        keys = np.unique(_joined_blocks(table["keys"], KEY))
        write_range(root, table["range"][0].as_py(), keys, np.ones(len(keys), FOUND))
        return table.select(["range"]).slice(0, 0)

    return united


def _count(root: str, bits: int, longest: int):
    """Occurrences of the candidates, and of all words as a phrase of none, added up over slices of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in text_slices(batches, "lang"):
            words = Words(texts, GAPS)
            sizes: dict[str, int] = {}
            for lang, size in zip(langs, np.bincount(words.text, minlength=len(texts)).tolist()):
                sizes[lang] = sizes.get(lang, 0) + size
            columns = [list(sizes), [""] * len(sizes), [0] * len(sizes), list(sizes.values())]
            for length, (keys, at) in enumerate(_phrases(words, langs, longest), 1):
                wanted = look_up(root, bits, FOUND, keys) > 0
                _, firsts, counts = np.unique(keys[wanted], return_index=True, return_counts=True)
                at = at[wanted][firsts]
                spans = zip(words.starts[at].tolist(), words.ends[at + length - 1].tolist())
                columns[0] += [langs[text] for text in words.text[at].tolist()]
                columns[1] += [b" ".join(words.data[a:b].split()) if length > 1 else words.data[a:b] for a, b in spans]
                columns[2] += [length] * len(at)
                columns[3] += counts.tolist()
            kinds = [pa.string(), pa.binary(), pa.int32(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([arrays[0], arrays[1].cast(pa.string()), *arrays[2:]], ["lang", "phrase", "words", "n"])

    return count


def frequent_phrases(docs: DataFrame, longest: int, support: int, shards: int = SHARDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``support`` times in a language, with their number ``n``.

    A row with an empty phrase of no words holds the number of all words of its language.
    """
    ship_package(docs.sparkSession)
    root = new_run_dir(docs.sparkSession, "phrases")
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    bits = ((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes).bit_length()
    mined = docs.mapInArrow(_mine(longest, shards, bits), "shard long, range long, keys binary, counts binary")
    frequent = mined.groupBy("shard", "range").applyInArrow(_frequent(-(-support // shards)), "range long, keys binary")
    frequent.groupBy("range").applyInArrow(_united(root), "range long").count()
    counted = docs.mapInArrow(_count(root, bits, longest), "lang string, phrase string, words int, n long")
    totals = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return checkpointed(totals.where((F.col("n") >= support) | (F.col("words") == 0)))


def _words(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _inner(phrase: Column, words: Column) -> Column:
    """All shorter phrases of at least two words inside a phrase."""
    lengths = F.sequence(F.lit(2), words - 1)
    inside = F.flatten(F.transform(lengths, lambda k: F.transform(F.sequence(F.lit(1), words - k + 1), lambda at: _words(phrase, at, k))))
    return F.array_distinct(inside)


def collocations(docs: DataFrame, longest: int = 3, support: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language, of two to ``longest`` words, that hold together best.

    A phrase that occurs a times is cut into two parts that occur l and r times, and scores a * a / (l * r) in millionths, rounded down; its
    weakest cut counts, and among equal ones the first.  Left out are phrases that stand inside a longer frequent one
    which makes up ``covered_percent`` of their occurrences or more.
    """
    counts = frequent_phrases(docs, longest, support)
    found = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({
        "left": _words(F.col("phrase"), F.lit(1), F.col("cut")),
        "right": _words(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut")),
    })
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(part, ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    cuts = cuts.withColumns({"over": exact["a"] * exact["a"] * 1_000_000, "under": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    inner = found.where("words > 2").select("lang", "a", F.explode(_inner(F.col("phrase"), F.col("words"))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a")).drop("longer")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(1 + counts.count() // RANKED_ROWS))
    for group in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("n"))
    return kept.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
