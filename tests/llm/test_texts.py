"""Languages, personal data, secrets and page text, on rows made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from signinwin.llm import language, pagetext, pii, secretscan
from signinwin.llm.spans import render

DOC = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING"


def docs(spark, texts, langs=None):
    """Documents numbered from 0, with an extra column named like an output column."""
    rows = [(i, t, langs[i] if langs else None, "s", None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def prose(seed, syllables, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(words))


LANGS = {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["tion", "ed", "th", "ing"]}


def test_language_on_held_out_texts_and_odd_rows(spark):
    texts, langs = [], []
    for lang, syllables in LANGS.items():
        for i in range(30):
            texts.append(prose(f"{lang}{i}", syllables, 40))
            langs.append(lang)
    df = docs(spark, texts, langs)
    model = language.learn(df, F.col("doc_id") % 3 != 0)
    assert model.languages == ["aa", "bb", "cc"]
    found = {r["doc_id"]: r for r in language.predict(df, model).collect()}
    assert all(found[i]["lang_pred"] == langs[i] and 0 <= found[i]["score"] <= 1 for i in range(0, 90, 3))
    odd = docs(spark, [None, "", "123 !?", prose("long", LANGS["bb"], 50_000), "日本語の文章です。" * 20])
    rows = {r["doc_id"]: r for r in language.predict(odd, model).collect()}
    assert [rows[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "bb"] and rows[0]["score"] == 0
    kept = language.keep_known_languages(odd, model)
    assert [(r["doc_id"], r["lang"]) for r in kept.collect()] == [(3, "bb")] and kept.columns == odd.columns


def test_a_language_with_one_short_text_takes_no_others(spark):
    langs = [lang for lang in LANGS for _ in range(20)]
    texts = [prose(f"{lang}{i}", LANGS[lang], 60) for i, lang in enumerate(langs)]
    model = language.learn(docs(spark, [*texts, "ok"], [*langs, "xx"]), F.lit(True))
    assert "xx" in model.languages
    more = docs(spark, [prose(f"new{i}", LANGS[lang], 60) for i, lang in enumerate(langs)])
    assert [r["lang_pred"] for r in language.predict(more, model).orderBy("doc_id").collect()] == langs
    assert language.keep_known_languages(more, model).count() == len(langs)


def test_languages_with_many_copies_of_few_texts_are_learned(spark):
    copies = spark.range(3000).select(F.explode(F.array(*[F.lit(f"l{i}") for i in range(12)])).alias("lang"))
    df = copies.select("lang", F.concat(F.lit("the only text in "), "lang").alias("text"))
    assert len(language.learn(df, F.lit(True), docs_per_language=2).languages) == 12


def test_languages_in_many_scripts(spark):
    def letters(first, n, step=1):
        return [chr(first + i * step) for i in range(n)]

    # Invented words in the letters of each script; two languages share the Cyrillic ones, two the Chinese ones.
    scripts = {"latin": letters(0x61, 26), "greek": letters(0x3b1, 17), "ru": letters(0x430, 32), "uk": letters(0x430, 32),
               "arabic": letters(0x628, 19), "zh": letters(0x4e00, 900), "zh2": letters(0x4e00, 900), "korean": letters(0xac00, 600, 7)}
    texts, langs = [], []
    for lang, signs in scripts.items():
        r = random.Random(lang)
        pairs = ["".join(r.choices(signs, k=2)) for _ in range(300)]
        for i in range(60):
            texts.append(prose(f"{lang}{i}", pairs, 120))
            langs.append(lang)
    df = docs(spark, texts, langs)
    model = language.learn(df, F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(df, model).collect()}
    assert [found[i] for i in range(0, len(langs), 3)] == langs[::3]
    unseen = prose("x", letters(0x10d0, 33), 200)  # Georgian
    kept = language.keep_known_languages(docs(spark, [*texts[::3], unseen]), model)
    assert [r["lang"] for r in kept.orderBy("doc_id").collect()] == langs[::3]


def test_moves_of_letters_without_a_column_are_the_same():
    samples = {"a": prose(1, LANGS["aa"], 400), "b": prose(2, LANGS["bb"] + LANGS["cc"], 400)}
    full, narrow = language.build_model(samples), language.build_model(samples, max_columns=5)
    texts = [prose(i, LANGS["aa"] + LANGS["bb"] + ["xyz"], 150) for i in range(9)]
    counts = [language.count_phrases([language._encode(t, m.alphabet) for t in texts], m) for m in (full, narrow)]
    assert len(narrow.rare_keys) and (counts[0] == counts[1]).all()


def test_language_without_labels(spark):
    df = docs(spark, ["some text", None])
    model = language.learn(df, F.lit(True))
    assert {r["lang_pred"] for r in language.predict(df, model).collect()} == {"und"}
    assert language.predict(df.limit(0), model).count() == 0


def test_suffix_automaton_knows_every_part():
    text = [1, 2, 1, 3, 2, 1, 2, 1, 1]
    moves = language.suffix_automaton(text)

    def known(part):
        state = 0
        for c in part:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    parts = {tuple(text[i:j]) for i in range(9) for j in range(i, 10)}
    assert all(known(p) for p in parts)
    r = random.Random(1)
    tries = [tuple(r.choices([1, 2, 3], k=4)) for _ in range(60)]
    assert [known(t) for t in tries] == [t in parts for t in tries]


def by_patterns(text):
    """The base kinds of personal data by plain regular expressions over the whole text."""
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and pii.luhn(digits):
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return render(out, pii.KINDS)


def test_anchors_find_what_patterns_find():
    r = random.Random(7)
    pieces = ["a@b.cd", "@", "..", ".", "1", "22", "4111 1111 1111 1111", "-", " ", "+", "+1 (555) 010-9999", "x", "%",
              "1.2.3.4", "256.1.1.1", "é", "0004", "b-c.d", "()", "\n"]
    for _ in range(3000):
        text = "".join(r.choices(pieces, k=r.randint(1, 14)))
        assert render(pii.find_pii(text)[0], pii.KINDS) == by_patterns(text), text


def test_pii_columns_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = ["write to é.ann@mail.example.org now", None, "", "nothing here", "IBAN: GB82 WEST 1234 5698 7654 32 ok",
             "ftp://anna:pw1@host.example/x"]
    df = docs(spark, texts)
    rows = {r["doc_id"]: r for r in pii.pii_spans(df).collect()}
    assert rows[0]["spans"] == "email:10:31" and rows[0]["n_email"] == 1
    assert rows[1]["base_sha256"] == rows[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[4]["spans"] == "iban:6:33" and rows[5]["spans"].startswith("login:6:14")
    clean = {r["doc_id"]: r for r in pii.without_pii(df).collect()}
    assert clean[0]["text"] == "write to é<EMAIL> now" and clean[0]["n_chars"] == len(clean[0]["text"])
    assert clean[1]["text"] is None and clean[3] == df.where("doc_id = 3").first()


def test_secrets(spark):
    r = random.Random(3)
    hexes = ["".join(r.choices("0123456789abcdef", k=40)) for _ in range(40)]
    # Made-up credentials.
    texts = [f'{prose(i, LANGS["cc"], 9)} token = "{h}" {prose(i + 99, LANGS["cc"], 9)} in 20260{i}11{i}' for i, h in
             enumerate(hexes)]
    df = docs(spark, texts)
    model = secretscan.learn_secrets(df)
    odd = ['the API_KEY: abcdefghijkl', "password=short", "AKIA" + "A1" * 8, "x" + "0f" * 8, None, "",
           'my client_key = "Zx81kQpLm29vTyB7nn3KqW0r" here', "in 2026011115 they had 12345678 of it"]
    rows = {r["doc_id"]: r for r in secretscan.secret_spans(docs(spark, odd), model).collect()}
    assert rows[0]["spans"] == "assign:4:25" and rows[1]["spans"] == "" and rows[2]["n_access"] == 1
    assert rows[3]["spans"] == "hex:1:17" and rows[4]["spans"] == rows[5]["spans"] == rows[7]["spans"] == ""
    assert rows[6]["spans"] == "crf:17:41" and rows[6]["base_sha256"] == rows[5]["base_sha256"]
    assert secretscan.learn_secrets(docs(spark, ["no secret", None])) is None
    assert secretscan.secret_spans(df, None).where("n_hex = 1 AND n_assign = 1").count() == 40


def test_secrets_in_parts_and_without_digits(spark):
    r = random.Random(6)

    def part(n, signs="abcdefghijklmnopqrstuvwxyz0123456789"):
        return "".join(r.choices(signs, k=n - 1)) + "4"

    # Made-up credentials: values in dotted parts, in prose with numbers and colons.
    texts = [f"{prose(i, LANGS['cc'], 30)} token: {part(20)}.{part(24)}.{part(12)} {prose(i + 500, LANGS['cc'], 30)}, see: "
             f"{prose(i + 900, LANGS['cc'], 12)} in 2026{i:04d}77." for i in range(150)]
    plain = [f"{prose(-i, LANGS['aa'], 40)}: {prose(-i - 999, LANGS['cc'], 9)} 2026{i:04d}31 then \"{prose(i, LANGS['bb'], 5)}\"" for i in range(150)]
    model = secretscan.learn_secrets(docs(spark, texts + plain))
    for text in texts + plain:
        assert all(end - start < 30 and " " not in text[start:end] for start, end, _ in secretscan.find_secrets(text, model)[1])
    assert not any(secretscan.find_secrets(text, model)[1] for text in plain)
    for text in ("passphrase: correct-horse-battery-staple", 'the client_key: "kqpLmzvTyBnnxKqWwRtUplkHgfDsa" here'):
        (start, end, _), = secretscan.find_secrets(text, model)[1]
        assert len(text[start:end]) > 20 and " " not in text[start:end]


def test_rare_secrets_are_learned_from(spark):
    # One made-up credential among many texts.
    texts = [prose(i, LANGS["aa"], 12) + f" 2026{i:05d}" for i in range(600)] + ["api_key = " + "q7Zk" * 8]
    assert secretscan.learn_secrets(docs(spark, texts), max_docs=40) is not None


def test_many_secrets_take_linear_time():
    r = random.Random(1)
    line = ["".join(r.choices("0123456789abcdef", k=40)) + "  file" for _ in range(20_000)]
    _, texts = secretscan.base_spans("\n".join(line[:9]))
    model = secretscan.train([secretscan.examples("\n".join(line[:9]), 20)[0]], 3, [(0, 2)], [2])
    started = time.process_time()
    base, more = secretscan.find_secrets("\n".join(line), model)
    assert len(base) == len(line) and not more and len(texts) == 9
    assert time.process_time() - started < 60  # comparing all with all takes many minutes


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, as all do.</div>
<article><h1>The &amp; title</h1><p>First   line,<br>second <b>line</b>.<p>Next, one: two.</p>
<ul><li>An item, too.</ul><aside>Buy!</aside><div id="comments"><p>I disagree, strongly.</p></div></article>
<form><p>Your name, please.</p></form><script>var a = "<p>no</p>";</script><footer>&copy; me</footer></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", "just text", 1)],
                                  "page_id BIGINT, url STRING, html STRING, text INT")
    rows = {r["page_id"]: r for r in pagetext.page_texts(pages).collect()}
    assert rows[1]["text"] == ("The & title\n\nFirst line, second line.\n\nNext, one: two.\n\nAn item, too.")
    assert rows[1]["n_chars"] == len(rows[1]["text"])
    assert [rows[i]["text"] for i in (2, 3, 4)] == ["", "", "just text"]


LONG = "A sentence of the article, with a comma and some more words to read. " * 6


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_text_keeps_short_blocks_beside_long_paragraphs(tag):
    html = (f"<body><div><a href=/>Home</a></div><{tag}><div><h1>Headline</h1></div><div><p>{LONG}</p><p>{LONG}</p></div>"
            f"<ul><li>First item<li>Second item</ul><table><tr><td>Cell<td>7</table></{tag}></body>")
    assert pagetext.main_text(html).split("\n\n") == [
        "Headline", LONG.strip(), LONG.strip(), "First item", "Second item", "Cell", "7"]


@pytest.mark.parametrize("start", [
    '<div class="content has-sidebar">', '<div class="layout no-sidebar"><div id="text">', '<article class="post comments-open">',
    '<form action="/">', "<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>"])
def test_page_text_inside_layout_names_and_open_heads(start):
    html = (f'{start}<h2>Headline</h2><p>{LONG}</p><div class="sidebar"><p>Not this.</p></div><p>{LONG}</p>'
            f'<div id="comments"><p>{LONG * 9}</p></div>')
    assert pagetext.main_text(html).split("\n\n") == ["Headline", LONG.strip(), LONG.strip()]


def test_page_text_leaves_out_comments_longer_than_the_article():
    html = f'<div><h1>Headline</h1><p>{LONG}</p></div><div class="comments"><h3>Replies</h3><p>{LONG * 9}</p></div>'
    assert pagetext.main_text(html) == f"Headline\n\n{LONG.strip()}"


def test_page_text_is_not_replaced_by_teasers():
    teaser = "<article><h2>Other story</h2><p>It goes on, as told here.</p></article>"
    html = f"<body><div><h1>Headline</h1><p>{LONG}</p><p>{LONG}</p><ul><li>Item</ul></div>{teaser}{teaser}</body>"
    want = ["Headline", LONG.strip(), LONG.strip()]
    assert pagetext.main_text(html).split("\n\n") == [*want, "Item"]
    html = f"<body><main><h1>Headline</h1></main><div><p>{LONG}</p><p>{LONG}</p></div></body>"
    assert pagetext.main_text(html).split("\n\n") == want


@pytest.mark.parametrize("piece", ["<div>x", "<div>x</section>", '<div class="ad">x', "<b>x", "<li><b>x"])
def test_page_text_of_deeply_nested_tags(piece):
    started = time.process_time()
    pagetext.main_text(piece * 100_000)
    assert time.process_time() - started < 60


def test_pages_without_rows(spark):
    assert pagetext.page_texts(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")).count() == 0


@pytest.mark.parametrize("html", ["<p>" * 3000 + "deep", "<div><p>a</div></p></b><li>", "<", "<!--", "&#0;&#xD800;"])
def test_page_text_of_broken_markup(html):
    assert isinstance(pagetext.main_text(html), str)
