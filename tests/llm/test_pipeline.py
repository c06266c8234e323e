"""The whole pipeline on a small table with known faults. All texts and addresses are made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
SYLLABLES = {"aa": ["ka", "lo", "mi", "te", "ru"], "bb": ["sch", "ung", "ein", "ver", "keit"]}


def prose(r, lang, n):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(2, 5))) for _ in range(n))


def write_tables(spark, folder, rows, items):
    data = [(i, text, lang, source, len(text or "")) for i, text, lang, source in rows]
    spark.createDataFrame(data, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")


def test_each_fault_is_dealt_with_and_clean_documents_stay(spark, tmp_path):
    r = random.Random(11)
    clean = {i: prose(r, "aa" if i % 2 else "bb", 120) for i in range(60)}
    item = prose(r, "aa", 30)
    near = clean[4].split()
    near[60] = "changed"
    faults = {
        100: None, 101: "", 102: "12345 --- 67890",          # no language
        103: clean[3], 104: " ".join(near),                  # copies
        105: f"{prose(r, 'aa', 50)} {item} {prose(r, 'aa', 50)}",  # a benchmark passage
        106: f"{prose(r, 'bb', 60)} mail jo.doe@example.com {prose(r, 'bb', 60)}",
    }
    rows = [(i, t, ("aa" if i % 2 else "bb") if i % 3 else None, "web" if i % 4 else None) for i, t in {**clean, **faults}.items()]
    write_tables(spark, tmp_path, rows, [(1, item), (2, None), (3, "ka")])

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {x["doc_id"]: x["text"] for x in docs.collect()}
    assert set(kept["languages"]) == {*clean, 103, 104, 105, 106}
    assert set(kept["near_duplicates"]) == {*clean, 105, 106}
    assert set(kept["benchmark_leaks"]) == {*clean, 106}
    last = kept["private_data"]
    assert {i: last[i] for i in clean} == clean
    assert "jo.doe" not in last[106] and last[106].split()[:60] == faults[106].split()[:60]

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mixed and all(last[x["doc_id"]] == x["text"] for x in mixed)


def test_empty_tables_pass_through(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
