"""Phrases against a plain-Python version that counts everything in one dictionary."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import phrases
from tests.llm.rows import TEXTS, documents


def _counts(rows, longest):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, sizes


def _collocations(rows, longest, support, top):
    counts, sizes = _counts(rows, longest)
    often = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= support}
    found = defaultdict(list)
    for (lang, phrase), a in often.items():
        longer = [n for (other, words), n in often.items() if other == lang and len(words) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(words)} "]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank): (phrase.decode(), -a, l, r, sizes[lang], -score)
        for lang, own in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    }


def _rows():
    draw = random.Random(5)
    words = ["new", "York", "york", "city", "the", "of", "a", "é", "日本", "x"]
    texts = [draw.choice([" ", "  ", "\t ", ", "]).join(draw.choices(words, [5, 3, 3, 4, 9, 8, 7, 2, 1, 1], k=draw.randrange(1, 50))) for _ in range(150)]
    return [*((text, draw.choice(["en", "fr", None])) for text in texts), *((text, "en") for text in TEXTS), ("word\x00 and\x0bmore; new york CITY." * 20, "und")]


@pytest.mark.parametrize(("longest", "top", "range_bytes"), [(3, 2000, 1 << 25), (4, 7, 300)])
def test_matches_plain_python(spark, monkeypatch, longest, top, range_bytes):
    monkeypatch.setattr(phrases, "RANKED_ROWS", 20)
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", (phrases.SHARDS, range_bytes))
    rows = _rows()
    docs = spark.createDataFrame([(k, text, lang, "x") for k, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string, phrase string")
    found = phrases.collocations(docs.repartition(7), longest, 10, top).collect()
    assert {(row["lang"], row["rank"]): tuple(row)[2:] for row in found} == _collocations(rows, longest, 10, top)
    assert len(found) > 10


def test_counts_that_no_64_bit_product_holds(spark, monkeypatch):
    n = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "", 0, 4 * n), ("en", "new", 1, n), ("en", "york", 1, n + 1), ("en", "new york", 2, n - 1)], "lang string, phrase string, words int, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    (row,) = phrases.collocations(None).collect()
    assert row["score"] == 1_000_000 * (n - 1) ** 2 // (n * (n + 1))


def test_empty_table(spark):
    docs = documents(spark, []).withColumn("lang", F.lit(None).cast("string"))
    assert phrases.collocations(docs).collect() == []


def test_adding_up_takes_little_memory():
    keys = np.arange(1 << 20, dtype=np.uint64) % 1000
    tracemalloc.start()
    distinct, counts = phrases._added_up(keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(distinct) == 1000 and counts.sum() == 1 << 20
    assert peak < keys.nbytes / 2
