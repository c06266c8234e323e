"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags tokens as the beginning of a secret, its inside, or outside, from
the token's shape, the words and signs beside it, and how code-like the file is.
Only tokens of eight or more characters can belong to a secret, and only with a digit or after a
colon, an equals sign or a quote; all others are outside by definition. That splits a text into short
chains that Viterbi decodes one by one, with the same result as over the whole text.

It learns from the corpus itself. Values that the patterns find in a bounded sample
are the secrets, also respelled in other alphabets and as passphrases so that shape and context count
rather than one format; all other candidates of the sample are not.
"""

from __future__ import annotations

import json
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .crf import ChainModel, Example, train, viterbi
from .spans import Span, span_columns, span_schema

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "crf")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Where a candidate may lie: at a digit, or right after a sign that comes before values.
_CANDIDATE = re.compile(r"""[0-9]|(?<=[=:"'])[ "']{0,3}([A-Za-z+/_-]{8})""")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")
_TOKEN_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
_LAST_WORD = re.compile(r"([A-Za-z_]+)([^A-Za-z_]*)$")
_NEXT_WORD = re.compile(r"[^A-Za-z_]*([A-Za-z_]+)")
_CODE = re.compile(r"[{}();<>\[\]=]")
#: The patterns in one, to tell which documents hold an example.
_ANY = (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{12}|AKIA[A-Z0-9]{14}|[0-9a-f]{16}""")
_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def base_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Matches of the fixed patterns, and where in them the secret values lie."""
    spans: list[Span] = []
    values: list[tuple[int, int]] = []
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                spans.append((*m.span(), "assign"))
                values.append(m.span(2))
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            spans.append((*m.span(), kind))
            if not m[0].isdigit():  # long numbers match too, but say nothing about secrets
                values.append(m.span())
    return spans, values


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover together, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _covered(start: int, end: int, stretches: tuple[list[int], list[int]]) -> int | None:
    """The number of a stretch that meets the span, if any."""
    i = bisect_right(stretches[1], start)
    return i if i < len(stretches[0]) and stretches[0][i] < end else None


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens that could belong to a secret, without another word in between."""
    run: list[tuple[int, int]] = []
    end = 0
    for m in _CANDIDATE.finditer(text):
        start = max(m.start(), m.start(1))
        if start < end:
            continue
        while start > end and text[start - 1] in _TOKEN_CHARS:
            start -= 1
        before, end = end, _TOKEN.match(text, start).end()
        if end - start < 8:
            continue
        if run and (run[-1][1] != before or any(c.isalnum() for c in text[before:start])):
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def _size(n: float) -> str:
    return str(int(n).bit_length())


def token_features(text: str, start: int, end: int, file: str) -> list[str]:
    token = text[start:end]
    lower, upper = any("a" <= c <= "z" for c in token), any("A" <= c <= "Z" for c in token)
    kinds = "".join(k for k, has in (("a", lower), ("A", upper), ("s", any(c in "+/_=-" for c in token))) if has)
    digits = sum(c.isdigit() for c in token)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False))
    out = ["any", f"kinds:{kinds}", f"size:{_size(len(token))}", f"digits:{4 * digits // len(token)}",
           f"different:{_size(len(set(token)))}", f"turns:{_size(turns)}", f"shape:{kinds}:{_size(len(token))}:{_size(turns)}",
           f"file:{file}"]
    if m := _LAST_WORD.search(text[max(0, start - 40):start]):
        sign = "".join(c for c in m[2] if not c.isspace())[-3:]
        out += [f"before:{m[1].lower()}", f"sign:{sign}"]
    if m := _NEXT_WORD.match(text[end:end + 30]):
        out.append(f"after:{m[1].lower()}")
    return out


def _file(text: str) -> str:
    """How code-like the text is: signs of code per thousand characters, by powers of two."""
    return _size(1000 * len(_CODE.findall(text)) / max(1, len(text)))


def examples(text: str, most: int) -> list[Example]:
    """Tagged chains of a text, at most ``most``, and respelled copies of its secrets."""
    _, values = base_spans(text)
    file = _file(text)

    def tagged(text: str, values: list[tuple[int, int]]) -> Iterator[Example]:
        stretches = _joined(values)
        for chain in chains(text):
            tags, last = [], None
            for start, end in chain:
                value = _covered(start, end, stretches)
                tags.append(OUTSIDE if value is None else INSIDE if value == last else BEGIN)
                last = value
            yield [token_features(text, s, e, file) for s, e in chain], tags

    out = [x for x, _ in zip(tagged(text, values), range(most), strict=False)]
    spell = random.Random(len(text))
    for start, end in values[:most]:
        left = text[max(0, start - 40):start]
        for alphabet in (*_ALPHABETS, ""):
            if alphabet:
                new = "".join(spell.choices(alphabet, k=spell.randint(16, 48))) + "7"
            else:
                new = "-".join("".join(spell.choices(ascii_lowercase, k=spell.randint(4, 8))) for _ in range(spell.randint(3, 5)))
            out += tagged(left + new + text[end:end + 30], [(len(left), len(left) + len(new))])
    return out


def _examples(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [json.dumps(x) for text in batch.column("text") for x in examples(text.as_py(), most)]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["example"])


def learn_secrets(docs: DataFrame, max_docs: int = 20_000, max_per_doc: int = 20,
                  max_examples: int = 20_000) -> ChainModel | None:
    """Train on a sample of about ``max_docs`` documents chosen by hash; None if no document holds a secret.

    Half of the sample are documents in which a pattern finds something, however rare they are. Only this
    sample is bounded: at most ``max_per_doc`` chains of a document and ``max_examples`` of either
    half take part.
    """
    texts = docs.where("text IS NOT NULL").select("text", F.col("text").rlike(_ANY).alias("secret"))
    with_secret, without = texts.agg(F.count_if("secret"), F.count_if(~F.col("secret"))).first()
    if not with_secret:
        return None
    data: list[Example] = []
    for secret, n in ((True, with_secret), (False, without)):
        share = min(1.0, max_docs / 2 / max(1, n))
        sample = texts.where((F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)) & (F.col("secret") == secret)).select("text")
        found = sample.mapInArrow(partial(_examples, most=max_per_doc), "example STRING").distinct()
        rows = found.orderBy(F.xxhash64("example"), "example").limit(max_examples // 2).collect()
        data += [tuple(json.loads(r["example"])) for r in rows]
    if not any(BEGIN in tags for _, tags in data):
        return None
    return train(data, 3, [(OUTSIDE, INSIDE)], [INSIDE])


def find_secrets(text: str, model: ChainModel | None) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and those that only the model finds."""
    base, _ = base_spans(text)
    more: list[Span] = []
    file = ""
    for chain in chains(text) if model else ():
        file = file or _file(text)
        tags = viterbi([token_features(text, s, e, file) for s, e in chain], model)
        for (start, end), tag in zip(chain, tags, strict=True):
            if tag == BEGIN:
                more.append((start, end, "crf"))
            elif tag == INSIDE:
                more[-1] = (more[-1][0], end, "crf")
    known = _joined([(start, end) for start, end, _ in base])
    return base, [m for m in more if _covered(m[0], m[1], known) is None]


def _scan(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    return span_columns(batches, partial(find_secrets, model=model.value and ChainModel(**model.value)), BASE, KINDS)


def secret_spans(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """Per document: counts of the pattern kinds, the digest of their spans, and all spans.

    Kinds are ``assign`` (a named value), ``access`` (a cloud access key), ``hex``
    (a long lower-case hexadecimal number) and ``crf`` (found by the model alone).
    Null and empty texts have no spans; without a model there are only patterns.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model and vars(model))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_scan, model=sent), span_schema(BASE))
