"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language and bucket in Spark.  The smoothed
log-probabilities form one small matrix (buckets x languages), which is broadcast.  A text's score is the
sum of the matrix rows its n-grams fall into, done in numpy for many texts at a time.  No text is ever cut short.

Defined results: a text that is NULL or has no letter is ``und`` with score 0.  With no labelled text to
learn from, every text is ``und``; ``keep_identified`` then keeps each that has a letter.  The label ``und`` is no
language to learn.  Ties go to the language that sorts first.  Other columns are kept as they are by
``keep_identified`` and never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import ship_package

UNKNOWN = "und"
TRAINING_ROWS = 20_000
BUCKET_BITS = 16
GRAMS = (1, 2, 3, 4)
SMOOTHING = 0.5
_BLOCK = 1 << 18


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _blocks(texts: Iterable[str]) -> Iterator[list[tuple[int, str]]]:
    """The texts, case folded and cut into parts of bounded size, each with its text's number; about ``_BLOCK`` characters at a time."""
    block, size = [], 0
    for number, text in enumerate(texts):
        text = text.lower()
        for start in range(0, len(text), _BLOCK):
            block.append((number, text[start : start + _BLOCK + GRAMS[-1] - 1]))
            size += len(block[-1][1])
            if size >= _BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def gram_buckets(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of the texts' character n-grams, many texts at a time: numbers of texts, where their n-grams begin, and the buckets."""
    for block in _blocks(texts):
        numbers = np.array([number for number, _ in block])
        codes = np.frombuffer("".join(part for _, part in block).encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.array([len(part) for _, part in block])
        ends = np.repeat(np.cumsum(sizes), sizes)
        places = np.arange(len(codes))
        own = places < ends - np.repeat(sizes, sizes) + _BLOCK  # n-grams that begin later belong to the next part
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(1, min(GRAMS[-1], len(codes)) + 1):
            mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if n in GRAMS:
                inside = own & (places + n <= ends)
                counts = np.add.reduceat(inside, np.cumsum(sizes) - sizes, dtype=np.int64)
                firsts = np.cumsum(counts) - counts
                yield numbers[counts > 0], firsts[counts > 0], mixed[inside[: len(mixed)]] >> np.uint32(32 - BUCKET_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, some in texts.items():
            own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for _, _, buckets in gram_buckets(some):
                own += np.bincount(buckets, minlength=len(own))
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": own[used]})


class Model:
    """Languages and their log-probabilities per bucket.  All languages are equally likely beforehand."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        smoothed = counts + SMOOTHING
        self.langs = langs
        self.log_probability = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and its probability for each text, scored many at a time."""
        readable = [k for k, text in enumerate(texts) if self.langs and has_letter(text)]
        found = [(UNKNOWN, 0.0)] * len(texts)
        if not readable:
            return found
        totals = np.zeros((len(readable), len(self.langs)))
        for numbers, firsts, buckets in gram_buckets(texts[k] for k in readable):
            np.add.at(totals, numbers, np.add.reduceat(self.log_probability.take(buckets, axis=0), firsts, axis=0, dtype=np.float64))
        best = totals.argmax(axis=1)
        scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        for k, language, score in zip(readable, best.tolist(), scores.tolist()):
            found[k] = (self.langs[language], score)
        return found


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learns from ``text`` and ``lang`` of about ``rows`` labelled documents, drawn at random (with a fixed seed)."""
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    share = min(1.0, rows / max(1, labelled.select("lang").count()))
    grams = labelled.sample(share, seed=7).mapInArrow(_count_grams, "lang string, bucket long, n long")
    found = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.zeros((1 << BUCKET_BITS, len(langs)))
    counts[found["bucket"].to_numpy(np.int64), np.searchsorted(langs, found["lang"])] = found["n"]
    return Model(langs, counts)


def language_of(model: Model, docs: DataFrame) -> Column:
    """A column (``lang_pred``, ``score``) for the ``text`` of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score"])

    return predicted(docs["text"])


def is_held_out(doc_id: Column) -> Column:
    """Every third document or so, by checksum of its id, is held out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents that are not held out."""
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_of(model, docs).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text is in an identifiable language; if none could be learned, all with a letter."""
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    if model.langs:
        return docs.where(language_of(model, docs)["lang_pred"] != UNKNOWN)

    @F.pandas_udf("boolean")
    def readable(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letter(text) for text in texts], dtype=bool)

    return docs.where(readable(docs["text"]))
