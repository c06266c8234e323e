"""Language of texts by cross-parsing entropy.

Each language is a suffix automaton over a bounded sample of its labelled text.
A text is cut greedily into the longest phrases that the automaton knows; the
fewer phrases, the closer the text is to the language. Phrases are normalised by
what it costs to point at one, ``log2`` of the longest sample's length, per character of
the text, which estimates the cross entropy in bits per character. All languages pay
the same price, so one with little labelled text doesn't come cheap.

Case, digits and punctuation carry no weight: everything but letters becomes one
space. Whole texts are parsed, in blocks of ``BLOCK`` characters side by side.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

UNKNOWN = "und"
BLOCK = 512
#: Characters parsed at once by one task.
AT_ONCE = 2_000_000

SCHEMA = "doc_id BIGINT, lang_pred STRING, score DOUBLE, bits DOUBLE, n_letters BIGINT, n_phrases BIGINT"


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one transition table.

    ``alphabet`` has the code of every code point: 0 for all but letters, 1 for
    letters outside the sample. ``moves[state, code]`` is the next state. Where the phrase ends there, it is
    ``~next``, next being the state after starting anew with that character.

    The table has columns for the most frequent letters only. Moves by others are few:
    ``rare_keys`` has their ``state << 21 | code`` in order, ``rare_moves`` the next states.
    ``signs`` tells which codes are letters that stand for a syllable or a word.
    """

    languages: list[str]
    alphabet: np.ndarray
    moves: np.ndarray
    roots: np.ndarray
    phrase_bits: float
    rare_keys: np.ndarray
    rare_moves: np.ndarray
    signs: np.ndarray


def _codes(text: str, codes: dict[str, int]) -> list[int]:
    """Letters by number (1 for letters outside the sample), runs of others as one 0."""
    out = [0]
    for c in text.lower():
        code = codes.get(c, 1) if c.isalpha() else 0
        if code or out[-1]:
            out.append(code)
    return out


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the minimal automaton that accepts every part of ``sequence``; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sequence:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return moves


def build_model(samples: dict[str, str], max_columns: int = 64) -> LanguageModel:
    """The model of ``samples``, a text per language."""
    languages = sorted(samples)
    letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    codes = {c: i + 2 for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0])))}
    width = min(len(codes) + 2, max_columns)
    tables, roots, longest, at = [], [], 2, 0
    rare: list[tuple[int, int]] = []
    for lang in languages:
        sequence = _codes(samples[lang], codes)
        moves = suffix_automaton(sequence)
        start = np.full(width, at, np.int32)
        for c, to in moves[0].items():
            if c < width:
                start[c] = at + to
        table = np.tile(~start, (len(moves), 1))
        for state, row in enumerate(moves):
            for c, to in row.items():
                if c < width:
                    table[state, c] = at + to
                else:
                    rare.append((at + state << 21 | c, at + to))
        tables.append(table)
        roots.append(at)
        longest = max(longest, len(sequence))
        at += len(moves)
    keys, nexts = np.array(sorted(rare), np.int64).reshape(-1, 2).T
    signs = np.array([False, False, *[unicodedata.east_asian_width(c) == "W" for c in codes]])
    return LanguageModel(languages, _alphabet(codes), np.concatenate(tables) if tables else np.zeros((0, width), np.int32),
                         np.array(roots, np.int32), float(np.log2(longest)), keys.copy(), nexts.astype(np.int32), signs)


def learn(docs: DataFrame, where: Column, chars_per_language: int = 32_000, docs_per_language: int = 128,
          chars_per_doc: int = 2_000) -> LanguageModel:
    """A model of every ``lang`` among the labelled rows that fulfil ``where``.

    Only this sample is bounded: per language at most ``docs_per_language``
    different texts, chosen by hash, ``chars_per_doc`` characters of each and
    ``chars_per_language`` in all.
    """
    labelled = docs.where(where & F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    rank = F.xxhash64("text")
    share = F.lit(0.0)
    for row in labelled.groupBy("lang").agg(F.approx_count_distinct(rank).alias("texts")).collect():  # copies share a hash
        share = F.when(F.col("lang") == row["lang"], min(1.0, 8 * docs_per_language / row["texts"])).otherwise(share)
    first = Window.partitionBy("lang").orderBy("rank")
    rows = (labelled.where(F.pmod(rank, F.lit(1 << 30)) < share * (1 << 30))
            .select("lang", rank.alias("rank"), F.substring("text", 1, chars_per_doc).alias("text"))
            .groupBy("lang", "rank").agg(F.min("text").alias("text"))
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= docs_per_language)
            .orderBy("lang", "n").collect())
    samples: dict[str, str] = {}
    for row in rows:
        samples[row["lang"]] = f"{samples.get(row['lang'], '')} {row['text']}"[:chars_per_language]
    return build_model(samples)


def _alphabet(codes: dict[str, int]) -> np.ndarray:
    table = np.zeros(0x110000, np.int32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = codes.get(c.lower(), 1)
    return table


def _encode(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Codes of the whole text, without repeated spaces and spaces at the ends."""
    codes = alphabet[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    codes = codes[keep]
    return codes[:-1] if len(codes) and not codes[-1] else codes


def _rare_moves(state: np.ndarray, codes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """As ``moves[state, code]``, for letters without a column; a row of states per language."""
    def look_up(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << 21 | codes
        at = np.minimum(np.searchsorted(model.rare_keys, keys), len(model.rare_keys) - 1)
        return model.rare_keys[at] == keys, model.rare_moves[at]

    roots = model.roots[:, None]
    known, onward = look_up(state)
    starts, anew = look_up(roots)
    return np.where(known, onward, ~np.where(starts, anew, roots))


def count_phrases(texts: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases of every text (rows) in every language (columns)."""
    pieces = [(i, codes[at:at + BLOCK]) for i, codes in enumerate(texts) for at in range(0, len(codes), BLOCK)]
    pieces.sort(key=lambda p: -len(p[1]))
    lengths = np.array([len(p) for _, p in pieces])
    block = np.zeros((len(pieces), BLOCK), np.int32)
    for row, (_, codes) in zip(block, pieces, strict=True):
        row[:len(codes)] = codes
    steps = np.ascontiguousarray(block.T)
    flat, width = model.moves.ravel(), model.moves.shape[1]
    has_rare = (steps >= width).any(1)
    state = np.repeat(model.roots[:, None], len(pieces), 1)
    phrases = np.ones(state.shape, np.int32)
    for t in range(lengths[0] if len(pieces) else 0):
        n = np.searchsorted(-lengths, -t, "left")
        if has_rare[t]:
            rare = steps[t, :n] >= width
            move = flat.take(state[:, :n] * width + np.where(rare, 1, steps[t, :n]))
            move[:, rare] = _rare_moves(state[:, :n][:, rare], steps[t, :n][rare], model)
        else:
            move = flat.take(state[:, :n] * width + steps[t, :n])
        ended = move >> 31
        phrases[:, :n] -= ended
        state[:, :n] = move ^ ended
    owner = np.array([i for i, _ in pieces], np.int64)
    return np.stack([np.bincount(owner, p, len(texts)) for p in phrases], 1).astype(np.int64)


def _judge(texts: list[np.ndarray], model: LanguageModel) -> list[tuple[str, float, float | None, int, int, int]]:
    """Per text what ``SCHEMA`` has after doc_id, and the number of its known signs for syllables and words."""
    if not model.languages:
        return [(UNKNOWN, 0.0, None, int((t > 0).sum()), 0, 0) for t in texts]
    phrases = count_phrases(texts, model)
    any_signs = model.signs.any()
    out = []
    for codes, n in zip(texts, phrases, strict=True):
        if not len(codes):
            out.append((UNKNOWN, 0.0, None, 0, 0, 0))
            continue
        bits = n * model.phrase_bits / len(codes)
        best = int(bits.argmin())
        rest = np.delete(bits, best)
        score = 1 - bits[best] / rest.min() if len(rest) else 1.0
        signs = int(model.signs[codes].sum()) if any_signs else 0
        out.append((model.languages[best], float(score), float(bits[best]), int((codes > 0).sum()), int(n[best]), signs))
    return out


def _judge_all(texts: pa.Array, model: LanguageModel) -> list[tuple]:
    """A column for each value of ``_judge``."""
    rows: list[tuple] = []
    group: list[np.ndarray] = []
    size = 0
    for text in texts:
        group.append(_encode(text.as_py() or "", model.alphabet))
        size += len(group[-1])
        if size >= AT_ONCE:
            rows += _judge(group, model)
            group, size = [], 0
    rows += _judge(group, model)
    return list(zip(*rows, strict=True)) if rows else [()] * 6


def _predict(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    m = LanguageModel(**model.value)
    for batch in batches:
        lang, score, bits, letters, phrases, _ = _judge_all(batch.column("text"), m)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
             pa.array(bits, pa.float64()), pa.array(letters, pa.int64()), pa.array(phrases, pa.int64())],
            ["doc_id", "lang_pred", "score", "bits", "n_letters", "n_phrases"])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the language and how sure it is.

    ``score`` is 0 to 1, the winner's lead: one minus its bits per character
    over the runner-up's. Null texts and those without a letter give ``und`` and
    0, as does everything if no language was learned. Equal bits go to the first
    language by name. ``n_phrases`` are the winner's phrases.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_predict, model=sent), SCHEMA)


def _keep_known(batches: Iterator[pa.RecordBatch], model: Broadcast, phrase_chars: float) -> Iterator[pa.RecordBatch]:
    m = LanguageModel(**model.value)
    for batch in batches:
        found, _, _, letters, phrases, signs = _judge_all(batch.column("text"), m)
        known = [lang != UNKNOWN and (p - 1) * phrase_chars <= n + s
                 for lang, p, n, s in zip(found, phrases, letters, signs, strict=True)]
        i = batch.schema.get_field_index("lang")
        if i >= 0:
            lang = pa.array([a if a is not None else b for a, b in zip(
                batch.column(i).to_pylist(), found, strict=True)], pa.string())
            batch = batch.set_column(i, "lang", lang.cast(batch.schema.field(i).type))
        yield batch.filter(pa.array(known, pa.bool_()))


def keep_known_languages(docs: DataFrame, model: LanguageModel, phrase_chars: float = 2.0) -> DataFrame:
    """The rows of ``docs`` written in a learned language, with a null ``lang`` filled in.

    Rejected are null texts, texts without a letter, and texts that no language
    explains: their phrases average under ``phrase_chars`` letters. Learned signs that
    stand for a syllable or a word, as in Chinese, Japanese and Korean, count as two.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema])
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))
    return docs.mapInArrow(partial(_keep_known, model=sent, phrase_chars=phrase_chars), schema)
