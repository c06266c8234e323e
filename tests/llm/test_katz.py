"""Katz backoff scores against a plain dictionary model, on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from signinwin.llm import katz


def tokens(text):
    out, word = [], ""
    for c in text or "":
        if c in " \t\n\v\f\r":
            out += [word] * bool(word)
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    return [*out, *[word] * bool(word), None]  # None is the end


class PlainModel:
    def __init__(self, texts):
        rows = [tokens(t) for t in texts]
        self.words = Counter(w for r in rows for w in r)
        self.pairs = Counter(p for r in rows for p in zip(["<start>", *r], r, strict=False))
        self.total = sum(self.words.values())
        self.one, self.two = (self.kept(c) for c in (self.words, self.pairs))
        self.contexts = Counter()
        for (h, _), n in self.pairs.items():
            self.contexts[h] += n
        self.unknown = 1 - sum(map(self.single, self.words))

    @staticmethod
    def kept(counts):
        return katz.discounts([sum(n == r for n in counts.values()) for r in range(1, 7)])

    def single(self, word):
        n = self.words[word]
        return (self.one[n - 1] if n < 6 else 1) * n / (self.total + katz.SPARE) if n else self.unknown

    def follows(self, h, word):
        n = self.pairs[h, word]
        if n:
            return (self.two[n - 1] if n < 6 else 1) * n / (self.contexts[h] + katz.SPARE)
        if not self.contexts[h]:
            return self.single(word)
        after = [w for g, w in self.pairs if g == h]
        weight = (1 - sum(self.follows(h, w) for w in after)) / (1 - sum(map(self.single, after)))
        return weight * self.single(word)

    def score(self, text):
        row = tokens(text)
        return sum(math.log10(self.follows(h, w)) for h, w in zip(["<start>", *row], row, strict=False))

    def base(self, text):
        return sum(math.log10((self.words[w] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))) for w in tokens(text))


@pytest.mark.parametrize("chunk_bytes", [300, 16_000_000])
def test_scores_equal_a_plain_model(spark, monkeypatch, chunk_bytes):
    r = random.Random(4)
    vocabulary = [f"w{int(r.paretovariate(0.7))}" for _ in range(300)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(0, 30))) for _ in range(150)]
    texts += [None, "", "  ", "W1 w1\tW1\nÄ ä x", "never seen before", "w1 " * 500, *["same old copy"] * 9]
    model = PlainModel([t for i, t in enumerate(texts) if i % 4])
    for h in ("w1", "<start>", "same", "w2"):
        assert math.isclose(sum(model.follows(h, w) for w in [*model.words, "unknown"]), 1)
    if chunk_bytes == 300:
        monkeypatch.setattr(katz, "_HOT", 20)  # frequent contexts in parts; tasks get the changed value with the function
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, chunk STRING")
    rows = katz.katz_scores(docs.repartition(3), F.col("doc_id") % 4 != 0, chunk_bytes).collect()
    assert sorted(x["doc_id"] for x in rows) == list(range(len(texts)))
    for x in rows:
        text = texts[x["doc_id"]]
        row = tokens(text)
        assert (x["learned"], x["n_tokens"], x["n_known"], x["train_tokens"]) == (
            x["doc_id"] % 4 != 0, len(row), sum(w in model.words for w in row), model.total)
        assert math.isclose(x["base_score"], model.base(text)) and math.isclose(x["score"], model.score(text)), text


def test_without_training_texts_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id BIGINT, text STRING")
    rows = katz.katz_scores(docs, F.lit(False)).collect()
    assert {(x["doc_id"], x["n_tokens"], x["n_known"], x["score"]) for x in rows} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert katz.katz_scores(docs.limit(0), F.lit(True)).count() == 0


def test_discounts_with_few_things_to_count():
    assert katz.discounts([0] * 6) == [0.5, 0.75, 1 - 0.5 / 3, 0.875, 0.9]
    kept = katz.discounts([1000, 400, 210, 130, 90, 60])
    assert all(0 < d < 1 for d in kept) and len(kept) == 5
    assert katz.discounts([100, 30, 12, 0, 0, 0])[2:] == [1.0] * 3
