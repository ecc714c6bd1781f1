"""Scores texts by an n-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of the training texts and stores them as sorted hash arrays, one folder for each length.  An entry holds
what the model needs of its n-gram: how many different words stand before it (for the longest n-grams: how often it occurs), and how many
words follow it, once, twice or more often.  Workers map these arrays into memory to score texts, so the model is never sent
around and may grow with the corpus.

A text is its words, A-Z lower-cased, and one end.  The words before its first one are start marks.  A word that never occurs in training
has the share of one more word in the uniform distribution that ends the interpolation.

Defined results: a NULL or empty text is only an end.  With nothing to learn from, every token has
probability 1.  Documents with equal ids are scored one by one.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.word_hashes import KEY, Words, byte_set, joined, key_range, look_up, mixed, read_range, text_slices, write_range
from sensorflow.session import new_run_dir, ship_package

#: Words in the longest n-grams.  The arrays of three-word phrases take over twice the room of two-word ones.
ORDER = 2
#: A range of keys holds the n-grams of about this many bytes of text.
RANGE_BYTES = 1 << 24
#: Words that a task gathers before it adds up their n-grams.
GATHERED_WORDS = 1 << 21
SPACE = byte_set(" \t\n\v\f\r")
START, END = mixed(np.array([1, 2], KEY))
LONGEST = np.dtype([("n", "<f4")])
SHORTER = np.dtype([("n", "<f4"), ("occurrences", "<f8"), ("followed", "<f4"), ("once", "<f4"), ("twice", "<f4"), ("more", "<f4")])
_ROWS = "range long, words binary, counts binary"


class Model(NamedTuple):
    """Where the arrays lie, and what holds for the whole training text."""

    root: str
    bits: int
    order: int
    discounts: list[list[float]]
    types: int
    tokens: int
    #: Single words by the number of different words before them: sum, and how many have one, two or more.
    words: list[float]


def marked(words: Words, texts: int, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one row of hashes, with start marks before and an end after each; the places to predict, and their texts."""
    row = np.full(len(words.hashes) + texts * order, START)
    row[np.arange(len(words.hashes)) + words.text * order + order - 1] = words.hashes
    own = np.bincount(words.text, minlength=texts) + order
    ends = np.cumsum(own) - 1
    row[ends] = END
    predicted = np.ones(len(row), bool)
    for mark in range(order - 1):
        predicted[ends - own + 1 + mark] = False
    return row, np.flatnonzero(predicted), np.repeat(np.arange(texts), own - order + 1)


def _keys(words: np.ndarray) -> np.ndarray:
    keys = words[0]
    for word in words[1:]:
        keys = joined(keys, word)
    return keys


def _added_up(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams (a column each) in ascending order of their keys, with the sums of their counts."""
    keys = _keys(words)
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    if not len(keys):
        return keys, words, counts
    return keys[firsts], words[:, order[firsts]], np.add.reduceat(counts[:, order], firsts, axis=1)


def _dealt(words: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    keys, words, counts = _added_up(words, counts)
    numbers = key_range(keys, bits)
    cuts = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
    parts = []
    for a, b in zip(cuts, cuts[1:]):
        order = a + np.argsort(words[0, a:b])  # equal first words side by side take hardly any room when compressed
        parts.append((words[:, order].tobytes(), counts[:, order].tobytes()))
    return pa.RecordBatch.from_pydict({
        "range": pa.array(numbers[cuts[:-1]], pa.int64()),
        "words": pa.array([part[0] for part in parts], pa.binary()),
        "counts": pa.array([part[1] for part in parts], pa.binary()),
    })


def _count(order: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for (texts,) in text_slices(batches):
            row, places, _ = marked(Words(texts, SPACE), len(texts), order)
            gathered.append(np.stack([row[places - k] for k in range(order - 1, -1, -1)]))
            size += len(places)
            if size >= GATHERED_WORDS:
                yield _dealt(np.concatenate(gathered, axis=1), np.ones((1, size), np.int64), bits)
                gathered, size = [], 0
        if size:
            yield _dealt(np.concatenate(gathered, axis=1), np.ones((1, size), np.int64), bits)

    return count


def _widened(words: np.ndarray, counts: list[np.ndarray], columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams with their sums in some ``columns`` of all that a shorter n-gram has."""
    _, words, sums = _added_up(words, np.stack(counts).astype(np.int64))
    wide = np.zeros((len(SHORTER), sums.shape[1]), np.int64)
    wide[columns] = sums
    return words, wide


def _store(root: str, bits: int, length: int, order: int):
    """Adds up and stores one range of n-grams of ``length`` words; returns what they say of shorter ones."""

    def store(table: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(x.as_buffer(), KEY).reshape(length, -1) for x in table["words"]], axis=1)
        value = LONGEST if length == order else SHORTER
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(len(value), -1) for x in table["counts"]], axis=1)
        keys, words, counts = _added_up(words, counts)
        values = np.empty(len(keys), value)
        for name, own in zip(value.names, counts):
            values[name] = own
        write_range(f"{root}/{length}", table["range"][0].as_py(), keys, values)
        seen = counts[0] > 0  # the others are only start marks
        words, n, occurrences = words[:, seen], counts[0, seen], counts[0 if length == order else 1, seen]
        if length == 1 or not len(n):
            return table.slice(0, 0)
        # What the first words have after them, and what the last words have before them, in the order of ``SHORTER``.
        ahead = _widened(words[:-1], [n, n == 1, n == 2, n > 2], slice(2, 6))
        behind = _widened(words[1:], [np.ones_like(n), occurrences], slice(0, 2))
        shorter, told = (np.concatenate(both, axis=1) for both in zip(ahead, behind))
        return pa.Table.from_batches([_dealt(shorter, told, bits)])

    return store


def _sums(root: str, order: int):
    """Per stored range and length: n-grams that occur 1 to 4 times, over twice, at all, their sum, and all occurrences of words."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                for length in range(1, order + 1):
                    _, values = read_range(f"{root}/{length}", number, LONGEST if length == order else SHORTER)
                    n = values["n"]
                    found = [*((n == k).sum() for k in (1, 2, 3, 4)), (n > 2).sum(), (n > 0).sum(), n.sum(dtype=float)]
                    found.append(values["occurrences"].sum() if length == 1 else 0)
                    yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "found": pa.array([list(map(float, found))])})

    return sums


def discounts(n: list[float]) -> list[float]:
    """What is taken off counts of 0, 1, 2 and more, from the numbers of n-grams that occur 1 to 4 times; half the count where these give none."""
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
    found = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0 for k in (1, 2, 3)]
    return [0.0] + [d if 0 < d <= k else k / 2 for k, d in zip((1, 2, 3), found)]


def train(docs: DataFrame, order: int = ORDER, range_bytes: int = RANGE_BYTES) -> Model:
    """Learns from every ``text`` of ``docs``; ``order`` is the number of words in the longest n-grams, at least two."""
    spark = docs.sparkSession
    ship_package(spark)
    root = new_run_dir(spark, "ngrams")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // range_bytes).bit_length()
    grams = docs.select("text").mapInArrow(_count(order, bits), _ROWS)
    for length in range(order, 0, -1):
        grams = grams.groupBy("range").applyInArrow(_store(root, bits, length, order), _ROWS)
    grams.count()
    found = spark.range(1 << bits).mapInArrow(_sums(root, order), "length int, found array<double>")
    sums = found.groupBy("length").agg(*(F.sum(F.col("found")[k]) for k in range(8))).orderBy("length").collect()
    once, twice, _, _, more, types, before, tokens = sums[0][1:]
    return Model(root, bits, order, [discounts(row[1:5]) for row in sums], int(types), int(tokens), [before, once, twice, more])


def log_probabilities(model: Model, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its tokens, those known from training, and its log10 probability by single words (add one half) and by the model."""
    row, places, text = marked(Words(texts, SPACE), len(texts), model.order)
    chance = np.full(len(row), 1 / (model.types + 1))
    before, once, twice, more = model.words
    keys = row
    for length, taken in enumerate(model.discounts, 1):
        if length > 1:
            followed = {name: np.roll(found[name], 1).astype(float) for name in SHORTER.names[2:]}
            before, once, twice, more = followed.values()
            keys = joined(np.roll(keys, 1), row)
        found = look_up(f"{model.root}/{length}", model.bits, LONGEST if length == model.order else SHORTER, keys)
        if length == 1:
            occurrences = found["occurrences"][places]
        n = found["n"].astype(float)
        left = n - np.take(taken, np.minimum(n, 3).astype(int)) + (taken[1] * once + taken[2] * twice + taken[3] * more) * chance
        chance = np.where(before, left / np.maximum(before, 1), chance)
    plain = np.log10((occurrences + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
    by_text = [np.bincount(text, weights, len(texts)) for weights in (None, occurrences > 0, plain, np.log10(chance[places]))]
    return tuple(by_text)


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document or so, by checksum of its id, is held out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score(model: Model, docs: DataFrame) -> DataFrame:
    """Each document's tokens and log10 probabilities, with the ``held_out`` flag that ``docs`` has."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, doc_ids, held_out in text_slices(batches, "doc_id", "held_out"):
            tokens, known, plain, own = log_probabilities(model, texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array(held_out, pa.bool_()), "n_tokens": tokens.astype(np.int64),
                "n_known": known.astype(np.int64), "train_tokens": np.full(len(texts), model.tokens), "base_score": plain, "score": own,
            })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("text", "doc_id", "held_out").mapInArrow(scored, schema)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores all documents by a model learned from those that are not held out."""
    docs = docs.select("text", "doc_id", is_held_out(F.col("doc_id")).alias("held_out"))
    return score(train(docs.where("not held_out"), order), docs)
