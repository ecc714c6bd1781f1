"""Batch scoring against a plain-Python naive Bayes over the same n-grams, on made-up texts."""

import math
from collections import Counter

import numpy as np
import pytest

from sensorflow.llm import language_id
from tests.llm.rows import PROSE


def _buckets(text):
    codes = [ord(c) for c in text.lower()]
    for start in range(len(codes)):
        mixed = 0
        for code in codes[start : start + 4]:
            mixed = (mixed + code) * 0x9E3779B1 % 2**32
            mixed ^= mixed >> 15
            yield mixed >> 16


TRAINING = {"en": [PROSE, "the end"], "xx": ["zzz yyy", "été 日本 😀", "q" * 30]}


def _score(text):
    logs = {}
    for lang, texts in TRAINING.items():
        counts = Counter(b for t in texts for b in _buckets(t))
        total = sum(counts.values()) + 0.5 * 2**16
        logs[lang] = sum(math.log((counts[b] + 0.5) / total) for b in _buckets(text))
    best = max(logs, key=logs.get)
    return best, 1 / sum(math.exp(x - logs[best]) for x in logs.values())


@pytest.mark.parametrize("block", [5, 64, 1 << 18])
def test_scores_match_plain_python(monkeypatch, block):
    monkeypatch.setattr(language_id, "_BLOCK", block)
    counts = np.zeros((1 << 16, 2))
    for column, texts in enumerate(TRAINING.values()):
        for _, _, buckets in language_id.gram_buckets(texts):
            np.add.at(counts[:, column], buckets, 1)
    model = language_id.Model(list(TRAINING), counts)
    texts = [None, "", "a", "The Wizards", "²½①", "12 !?", "zz", PROSE * 3, "日本", "İ", "x1"]
    for text, (lang, score) in zip(texts, model.predict(texts), strict=True):
        if text in (None, "", "²½①", "12 !?"):
            assert (lang, score) == ("und", 0.0)
        else:
            best, expected = _score(text)
            assert lang == best and score == pytest.approx(expected, rel=1e-3)
    assert language_id.Model([], np.zeros((1 << 16, 0))).predict(["text"]) == [("und", 0.0)]
