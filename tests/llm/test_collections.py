"""Near duplicates, benchmark leaks, mixing, vectors, urls and archives against brute force, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signinwin.llm import components, leaks, mixing, neardup, topk, urls, warc

DOC = "doc_id BIGINT, text STRING, source STRING, component_id STRING"


def words(r, n):
    return ["".join(r.choices("abcdefghij", k=4)) for _ in range(n)]


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    passage = words(r, 60)
    texts = [None, "", "  ", "One two", "one  TWO", "three"]
    for _ in range(12):
        base = words(r, r.randint(20, 120))
        for _ in range(r.randint(1, 9)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = "new" + str(r.random())
            texts.append(" ".join(copy))
    texts += [" ".join(passage + words(r, r.randint(10, 60))) for _ in range(25)]
    order = list(range(len(texts)))
    r.shuffle(order)
    docs = spark.createDataFrame([(order[i], t, "s", "x") for i, t in enumerate(texts)] + [(None, "one two", "s", "x")], DOC)

    sets = {}
    for i, text in zip(order, texts, strict=True):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if group[a] > group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b]
    rows = neardup.near_duplicates(docs, words=4).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows if r["doc_id"] is not None} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = neardup.without_near_duplicates(docs.union(docs.where("doc_id = 0")), words=4)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*{group[i] for i in sets}, None])
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_links_between_groups_are_found_across_blocks(spark):
    r = random.Random(2)
    base = words(r, 100)
    texts = [" ".join(base[:i] + [f"x{i}"] + base[i + 1:]) for i in range(0, 100, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    met = docs.select(F.lit(0).cast("long").alias("first"), "doc_id", F.col("doc_id").alias("component"),
                      F.lit(True).alias("apart"))
    links = neardup._links_across(met, docs, 4, 80, block=3)
    assert {r["component"] for r in components.components(links).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components.components(links).where("component = 0").count() == 60


def test_leaks(spark):
    r = random.Random(9)
    items = [words(r, n) for n in (12, 30, 45, 300, 4)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id BIGINT, text STRING")
    changed = list(items[2])
    changed[20] = "other"  # 36 of 46 shingles stay: under 0.8
    edge = ["other", *items[3][1:]]
    texts = [" ".join(words(r, 30) + items[1] + words(r, 5000)), " ".join(items[0]).upper().replace(" ", ", "),
             " ".join(changed), " ".join(words(r, 3) + edge), " ".join(items[2][:20]), None, "", " ".join(items[4])]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)] + [(None, texts[0], None, None)], DOC)
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.leaked_items(docs, bench).collect()}
    assert set(found) == {(0, 1), (None, 1), (1, 0), (3, 3), (7, 4)}
    assert found[0, 1]["first_word"] == 30 and found[0, 1]["similarity"] == 1 and 0.8 <= found[3, 3]["similarity"] < 1
    assert sorted(r["doc_id"] for r in leaks.without_leaks(docs, bench).collect()) == [2, 4, 5, 6]
    assert leaks.leaked_items(docs, bench.limit(0)).count() == leaks.leaked_items(docs.limit(0), bench).count() == 0
    short = spark.createDataFrame([(1, "Yes"), (2, "What is dew?")], "item_id BIGINT, text STRING")
    said = spark.createDataFrame([(1, "She said yes to the plan."), (2, "Asked: what is dew? Water.")], "doc_id BIGINT, text STRING")
    assert leaks.leaked_items(said, short).count() == 2
    assert [r["doc_id"] for r in leaks.without_leaks(said, short).collect()] == [1]
    assert leaks.leaked_items(docs, bench, max_broadcast=0).count() == 5


def test_leaks_of_short_items_and_of_scripts_without_spaces(spark):
    bench = spark.createDataFrame([(0, "Who was it?"), (1, "水在什么温度下会沸腾"), (2, "น้ำเดือดที่อุณหภูมิเท่าใด"), (3, "?!"), (4, "zebra")],
                                  "item_id BIGINT, text STRING")
    texts = ["they asked: who was it, who was it", "请问水在什么温度下会沸腾？谢谢", "ถามว่าน้ำเดือดที่อุณหภูมิเท่าใดครับ", "who was that it", "a zebra!", "水会沸腾"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.leaked_items(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (4, 4)} and all(r["similarity"] == 1 for r in found.values())
    assert (found[0, 0]["first_word"], found[0, 0]["n_words"], found[1, 1]["first_word"]) == (2, 3, 2)


def test_mixing_reaches_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").alias("source"),
                                    F.lit(1).alias("rate"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source STRING, weight DOUBLE")
    rates = mixing.repetition_rates(docs, weights)
    for limit in (100, 0):
        mixed = mixing.mix(docs, rates, max_broadcast=limit)
        n = Counter(r["source"] for r in mixed.select("source").collect())
        assert set(n) == {"big", None} and abs(n["big"] - 1025) < 160 and abs(n[None] - 3075) < 280
    assert mixed.columns == docs.columns
    per_doc = Counter(r["doc_id"] for r in mixed.where("source = 'big'").collect())
    counts = np.array([per_doc.get(i, 0) for i in range(4000)])
    assert abs(counts.var() / counts.mean() - 1) < 0.15  # as in a Poisson distribution
    ids = [r["doc_id"] for r in mixing.mix(docs, mixing.repetition_rates(docs, smoothing=1.0)).collect()]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(0, 0.1, (400, 8)).round(2)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    rows += [(400, None, 0), (401, [1.0, None], 0), (402, [float("nan")] * 8, 0), (403, [float("inf")] * 8, 0), (404, [], 0),
             (None, [1.0] * 8, 0)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, score INT")
    whole = np.floor(256 * np.vstack([vectors.astype(np.float32).astype(float), np.zeros(8)])).astype(int)
    ids = [*range(400), 404]
    expected = set()
    for q, v in zip(ids, whole, strict=True):
        if q % 10 == 0:
            best = sorted((-int(v @ w), i) for i, w in zip(ids, whole, strict=True) if i != q)[:5]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    found = topk.top_k(df, F.col("vec_id") % 10 == 0, block_rows=150, group_bytes=1_500)
    assert {tuple(r) for r in found.collect()} == expected
    assert topk.top_k(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_url_parts_and_rules(spark):
    given = ["http://A.Example.COM/en/x?q#f", "https://www.example.com/en/", "x.net", None, "http://notexample.com/en/1",
             "s://b.net/fr/2://x", "http://h.com?x/y", "http://Ü.NET/es/"]
    df = spark.createDataFrame([(i, u, "z") for i, u in enumerate(given)], "page_id BIGINT, url STRING, host STRING")
    rows = [tuple(r)[1:] for r in urls.judge_urls(df, ["com/", "www.example.com/en/"],
                                                  ["example.com/en/", "net/es/", "net/fr/"]).orderBy("page_id").collect()]
    assert rows == [("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                    ("", "", None, "allow"), ("", "", None, "allow"), ("notexample.com", "/en/1", "com/", "allow"),
                    ("b.net", "/fr/2://x", "net/fr/", "block"), ("h.com", "", None, "allow"), ("Ü.net", "/es/", "net/es/", "block")]


def test_url_method_blocks_like_templates_and_spares_other_sections(spark):
    given = [f"http://shop.net/section{i}/page{j}" for i in range(25) for j in range(4)]
    given += [f"http://{host}.net/fr/page{j}" for host in ("shop", "a", "b") for j in range(30)]
    given += [f"http://blog.org/fr/page{j}" for j in range(5)] + [f"http://blog.org/it/page{j}" for j in range(5)] + [None, "no url"]
    df = spark.createDataFrame(list(enumerate(given)), "page_id BIGINT, url STRING")
    rows = {given[r["page_id"]]: (r["rule"], r["verdict"]) for r in urls.judge_urls(df, ["com/"], ["net/fr/"]).collect()}
    for url, (rule, verdict) in rows.items():
        assert verdict == ("block" if url and "/fr/" in url else "allow"), url
        assert rule == ("net/fr/" if url and ".net/fr/" in url else None)
    assert urls.judge_urls(df.limit(0), ["com/"], ["net/fr/"]).count() == 0


def test_url_templates_carry_labels_to_their_other_pages(spark):
    r = random.Random(1)
    rows = [(f"shop/{w}", True) for w in words(r, 40)] + [(f"shop/{w}", None) for w in words(r, 40)]
    rows += [(f"news/{w}", False) for w in words(r, 40)]
    df = spark.createDataFrame([("h", *x) for x in rows], "host STRING, raw STRING, blocked BOOLEAN")
    found = urls.path_templates(df).groupBy("template").agg(F.sum("n"), F.sum("blocked")).collect()
    assert {tuple(x) for x in found} == {("shop/*", 80, 40), ("news/*", 40, 0)}


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, least):
    html = ["<p>é\r\n\r\nx</p>", "", None, "<p>é\r\n\r\nx</p>", "other", "abc", "abc", "long " * 50_000]
    pages = spark.createDataFrame([(i, f"http://x/é {i}\r\nA: b" if i else None, h, "z") for i, h in enumerate(html)],
                                  "page_id BIGINT, url STRING, html STRING, file STRING")
    index = warc.write_archives(pages, min_revisit_bytes=least)
    rows = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert len(rows) == index.count() == len(html)
    refers = {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"}
    assert refers == ({2: 1, 3: 0, 6: 5} if least == 0 else {3: 0})
    for i, h in enumerate(html):
        payload = (h or "").encode()
        body = rows[refers.get(i, i)]["payload"]
        assert body == payload and rows[i]["payload_bytes"] == len(payload)
        assert rows[i]["payload_digest"] == warc.payload_digest(payload)
    some = warc.read_records(index.where("page_id IN (4, 7)"), max_gap=0)
    assert {r["page_id"] for r in some.collect()} == {4, 7}
