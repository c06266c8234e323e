"""Personal data in texts, found by anchors.

One Aho-Corasick pass reports the characters and cues that every kind of
personal data must hold: at-signs, plus signs, digits, URL schemes and the word
IBAN. At each anchor a small deterministic parser expands to the boundaries of
the address or number and validates it. Prose without anchors costs one pass.

Kinds, in order: ``email``, ``ip``, ``card`` (12 to 19 digits passing Luhn),
``phone``, ``iban`` (check digits valid) and ``login`` (the user part of a URL).
Matches of one kind never overlap; those of different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import Span, span_columns, span_schema

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "login")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_LOGIN = re.compile(r"([^\s/?#@]+)@[A-Za-z0-9\[]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _anchors() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for cue in ("@", "+", *"0123456789"):
        a.add_word(cue, cue if cue in "@+" else "0")
    a.add_word("://", "/")
    for cue in ("IBAN", "Iban", "iban"):
        a.add_word(cue, "i")
    a.make_automaton()
    return a


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = ord(d) - 48
        total += n if i % 2 == 0 else n * 2 - 9 * (n > 4)
    return total % 10 == 0


def _octets(address: str) -> bool:
    """Every part is at most 255; leading zeros don't count."""
    return all(len(p) <= 3 and int(p or "0") <= 255 for p in (x.lstrip("0") for x in address.split(".")))


def _iban(number: str) -> bool:
    s = number[4:] + number[:4]
    return 15 <= len(s) <= 34 and int("".join(str(int(c, 36)) for c in s)) % 97 == 1


def find_pii(text: str, anchors: ahocorasick.Automaton | None = None) -> tuple[list[Span], list[Span]]:
    """The spans of the base kinds, and those of the other kinds."""
    base: list[Span] = []
    more: list[Span] = []
    email_end = ip_end = card_end = phone_end = iban_end = login_end = 0
    for last, cue in (anchors or _anchors()).iter(text):
        if cue == "0":
            # A digit inside a run that was already tried can't start a longer match.
            inside = last > 0 and text[last - 1] in _DIGITS
            if last >= card_end and (m := _CARD.match(text, last)):
                card_end = m.end()
                if card_end - last >= 12:
                    digits = _NOT_DIGIT.sub("", m[0])
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        base.append((last, card_end, "card"))
            if last >= ip_end and (not inside or last == ip_end) and (m := _IP.match(text, last)):
                ip_end = m.end()
                if _octets(m[0]):
                    base.append((last, ip_end, "ip"))
        elif cue == "@":
            if last and text[last - 1] in _LOCAL and (m := _DOMAIN.match(text, last + 1)):
                start = last
                while start > email_end and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last:
                    email_end = m.end()
                    base.append((start, email_end, "email"))
        elif cue == "+":
            if last >= phone_end and (m := _PHONE.match(text, last)):
                phone_end = m.end()
                if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    base.append((last, phone_end, "phone"))
        elif cue == "/":
            if last >= login_end and (m := _LOGIN.match(text, last + 1)):
                login_end = m.end(1)
                more.append((last + 1, login_end, "login"))
        elif last >= iban_end and (m := _IBAN.match(text, last + 1)):
            # Words in capitals may follow the number: take the longest part that validates.
            compact, ends = "", []
            for i, c in enumerate(m[1]):
                if c != " ":
                    compact += c
                    ends.append(m.start(1) + i + 1)
            n = next((n for n in range(len(compact), 14, -1) if _iban(compact[:n])), 0)
            if n:
                iban_end = ends[n - 1]
                more.append((m.start(1), iban_end, "iban"))
    return base, more


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return span_columns(batches, partial(find_pii, anchors=_anchors()), BASE, KINDS)


def pii_spans(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, the digest of their spans, and all spans.

    Every row of ``docs`` gives one row, repeated ones too. A null or empty
    text has no spans. Other columns than doc_id and text are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, span_schema(BASE))


def redact(text: str, anchors: ahocorasick.Automaton | None = None) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    base, more = find_pii(text, anchors)
    out, at = [], 0
    for start, end, kind in sorted(base + more, key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _anchors()
    for batch in batches:
        i = batch.schema.get_field_index("text")
        texts = [None if t is None else redact(t, anchors) for t in (x.as_py() for x in batch.column(i))]
        yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))


def without_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by placeholders; all columns and rows stay.

    Texts without personal data, and null ones, are unchanged. A column
    ``n_chars`` is set to the new length where it is not null.
    """
    out = docs.mapInArrow(_redact, docs.schema)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull() & F.col("text").isNotNull(), length)
                             .otherwise(F.col("n_chars")))
    return out
