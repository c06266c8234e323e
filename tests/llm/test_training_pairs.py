"""Token alignment and hard negatives against brute force, on made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from signinwin.llm import alignment, jobs, negatives

# Made up: odd spacing, scripts of one to four bytes a letter, names of special tokens, and signs that a tokenizer alters.
TEXTS = ["Hello world, it's  two   spaces", " leads and trails ", "tabs\tand\nlines\n\n next \n x", "Grüße aus Köln 日本語の文 🤖🤖 ok",
         "naïve é ﬁ ① ½", "<s> and <|endoftext|> are text", "alters ▁ it", "a" * 300 + " b", "   ", " x y ​ z",
         "مرحبا بالعالم 12,345.67", "x", None, "", "Hello world, it's  two   spaces", "한국어 문장 👩‍👩‍👧 \x1c \x85 end"]


def whole_alignment(text, a, b):
    """Groups and links of the whole text at once, by decoded bytes alone."""
    if not text:
        return None
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    letters = alignment._byte_letters()
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i in b_ids for p in [b.id_to_piece(i)]]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes)]
    groups, links, at = [], [], (0, 0)
    for cut in sorted(set(ends[0]) & set(ends[1])):
        to = ends[0].index(cut) + 1, ends[1].index(cut) + 1
        groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a_ids, b_ids), at, to, strict=True)))
        links.append((a_ids[to[0] - 1], b_ids[to[1] - 1]))
        at = to
    return len(a_ids), len(b_ids), groups, links


def test_aligned_tokens_equal_whole_texts(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    r = random.Random(3)
    signs = [" ", " ", "\n", "a", "the", "É", "日", "🤖", "'s", ".", "1", "\t", "▁", "ß"]
    texts = TEXTS + ["".join(r.choices(signs, k=r.randint(1, 40))) for _ in range(200)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, row STRING").write.parquet(path)
    want = [whole_alignment(t, a, b) for t in texts]
    counts = Counter(link for w in want if w for link in w[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    rows = {x["doc_id"]: tuple(x)[1:] for x in jobs.aligned_tokens(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, w in enumerate(want):
        if w is None:
            assert rows[i] == (0, 0, 0, 0, 0, 0, ""), texts[i]
            continue
        n_a, n_b, groups, links = w
        assert rows[i] == (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                           sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()), texts[i]
    assert sum(w is None for w in want) > 2 and sum(w is not None for w in want) > 50


def test_no_documents_have_no_alignment(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    rows = alignment.align(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert alignment.with_support(rows).count() == 0


VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, rank STRING"


def mined(rows, anchors):
    """All pairs, one anchor at a time."""
    sound = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, v, label in sound:
        if i not in anchors:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, w, other in sound if j != i)
        for p, j, _ in [x for x in ranked if x[2] == label][:5]:
            hard = [x for x in ranked if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out |= {(i, j, k, n, -p, -s) for k, (s, n, _) in enumerate(hard, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    r = np.random.default_rng(1)
    centres = r.normal(size=(4, 6))
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + r.normal(size=6) * 0.6, 1).astype(np.float32)], int(r.integers(0, 3)), "x")
            for i in range(400)]
    rows += [(1000 + i, rows[i][1], (rows[i][2] + 1) % 3, "x") for i in range(40)]  # equal scores
    rows += [(2000, None, 1, "x"), (2010, [1.0, None, 1.0, 0.0, 0.0, 0.0], 1, "x"), (2020, [float("nan")] * 6, 1, "x"),
             (2030, [1.0] * 6, None, "x"), (2040, [0.0] * 6, 1, "x")]
    vectors = spark.createDataFrame(rows, VECTORS)
    want = mined(rows, {i for i, *_ in rows if i % 10 == 0})
    assert len(want) > 200
    monkeypatch.setattr(negatives, "_AT_ONCE", 500)
    for options in ({}, {"block_rows": 100, "group_bytes": 500}):
        got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **options).collect()
        assert len(got) == len(want) and {tuple(x) for x in got} == want
    twice = negatives.hard_negatives(vectors.union(vectors), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, twice.collect())) == sorted(want)
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    with pytest.raises(ValueError):
        negatives.hard_negatives(vectors, F.lit(True), high=120)
