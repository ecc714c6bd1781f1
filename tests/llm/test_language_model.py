"""The n-gram model against a plain-Python version of its definition, on small texts."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorflow.llm import kneser_ney
from tests.llm.rows import documents


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


class PlainModel:
    """Kneser-Ney from dictionaries of n-grams."""

    def __init__(self, texts, order):
        self.order, self.levels = order, {}
        grams = Counter()
        for text in texts:
            row = ["<s>"] * (order - 1) + _tokens(text)
            grams.update(tuple(row[i : i + order]) for i in range(len(row) - order + 1))
        self.words = Counter()
        for gram, n in grams.items():
            self.words[gram[-1]] += n
        for length in range(order, 0, -1):
            contexts = defaultdict(dict)
            for gram, n in grams.items():
                contexts[gram[:-1]][gram[-1]] = n
            numbers = Counter(grams.values())
            self.levels[length] = contexts, kneser_ney.discounts([numbers[k] for k in (1, 2, 3, 4)])
            grams = Counter(gram[1:] for gram in grams)

    def probability(self, context, word):
        chance = 1 / (len(self.words) + 1)
        for length in range(1, self.order + 1):
            contexts, taken = self.levels[length]
            own = contexts.get(tuple(context[len(context) - length + 1 :]))
            if own:
                n = own.get(word, 0)
                left = sum(taken[min(k, 3)] for k in own.values())
                chance = (n - taken[min(n, 3)] + left * chance) / sum(own.values())
        return chance

    def score(self, text):
        row = ["<s>"] * (self.order - 1) + _tokens(text)
        return sum(math.log10(self.probability(row[i - self.order + 1 : i], row[i])) for i in range(self.order - 1, len(row)))


def _texts():
    draw = random.Random(3)
    words = ["the", "The", "fox", "runs", "a", "日本", "é", "x" * 40, "far"]
    return [None, "", " \t\n", "the", "never seen before", *(" ".join(draw.choices(words, [9, 2, 5, 4, 4, 1, 1, 1, 1], k=draw.randrange(1, 60))) for _ in range(60))]


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.parametrize("range_bytes", [1 << 24, 500])
def test_scores_match_plain_python(spark, monkeypatch, order, range_bytes):
    texts = _texts()
    held_out = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))]
    learned = [text for text, out in zip([*texts, "no id"], [*held_out, False]) if not out]
    plain = PlainModel(learned, order)
    tokens, types = sum(plain.words.values()), len(plain.words)
    docs = documents(spark, texts).withColumn("held_out", kneser_ney.is_held_out(kneser_ney.F.col("doc_id")))
    model = kneser_ney.train(docs.where("not held_out"), order, range_bytes)
    assert (model.tokens, model.types) == (tokens, types)
    rows = {row["doc_id"]: row for row in kneser_ney.score(model, docs).collect()}
    assert len(rows) == len(texts) + 1
    for k, text in enumerate(texts):
        row, own = rows[k], _tokens(text)
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held_out[k], len(own), tokens)
        assert row["n_known"] == sum(token in plain.words for token in own)
        assert row["base_score"] == pytest.approx(sum(math.log10((plain.words[t] + 0.5) / (tokens + 0.5 * (types + 1))) for t in own))
        assert row["score"] == pytest.approx(plain.score(text), rel=1e-5)


def test_probabilities_of_all_next_words_add_up_to_one():
    plain = PlainModel(_texts(), 3)
    for context in (["<s>", "<s>"], ["the", "fox"], ["a", "nowhere"]):
        assert sum(plain.probability(context, word) for word in [*plain.words, "<new>"]) == pytest.approx(1)


def test_nothing_to_learn_from_and_empty_tables(spark):
    assert kneser_ney.score_documents(documents(spark, [])).collect() == []
    held_out = next(k for k in range(99) if zlib.crc32(str(k).encode()) % 5 == 1)
    docs = documents(spark, ["some words"], first=held_out).where("doc_id is not null")
    (row,) = kneser_ney.score_documents(docs).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0, 0)


def test_a_text_longer_than_a_slice_and_a_word_longer_than_a_block(monkeypatch):
    from sensorflow.llm import word_hashes

    monkeypatch.setattr(word_hashes, "SLICE_BYTES", 64)
    word_hashes._powers.cache_clear()
    text = " ".join(["alpha", "b" * 200, "Beta"] * 30).encode()
    words = word_hashes.Words([text, b"", b"beta " + b"B" * 200], kneser_ney.SPACE)
    word_hashes._powers.cache_clear()
    own = [text.split()[k % 3].lower() for k in range(90)] + [b"beta", b"b" * 200]
    assert [words.data[a:b] for a, b in zip(words.starts, words.ends)] == own
    assert words.text.tolist() == [0] * 90 + [2, 2]
    known = {}
    assert all(known.setdefault(word, key) == key for word, key in zip(own, words.hashes.tolist()))
    assert len(set(known.values())) == 3


def test_repeated_ids_are_scored_one_by_one(spark):
    docs = documents(spark, ["one two", "one two three"]).where("doc_id is not null")
    assert np.sort([row["n_tokens"] for row in kneser_ney.score_documents(docs.union(docs)).collect()]).tolist() == [3, 3, 4, 4]
