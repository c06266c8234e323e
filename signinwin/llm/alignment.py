"""Alignment of two tokenizers over the same texts.

One tokenizer is a byte-level BPE, the other a sentencepiece BPE with byte fallback.
Each reports the span of text that a token covers. The spans are coarse cuts: a token
that holds part of a character reports the whole character, or nothing. Such tokens
are placed by their decoded bytes. Where tokens of both sides end at the same byte,
the text is cut into groups of tokens that say the same, and the two tokens that end there
are linked.

Neither tokenizer merges across the space before a word. So words that occur again are
not encoded anew, and new ones are encoded many at a time.
"""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import small, stored

ALIGNED = ("doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING, "
           "links ARRAY<STRUCT<a: INT, b: INT, n: BIGINT>>")
_WORD = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: What can follow an id in written groups; lines part words.
_SIGNS = ",|;\n"
#: So many words are kept for reuse.
_KEPT = 200_000
#: Longer words are not.
_KEPT_CHARS = 64
#: New words are encoded together up to this many characters.
_BLOCK = 20_000
#: Characters of text whose words a task holds at once.
_PIECE = 1_000_000
#: Characters of output after which a task hands on its rows.
_AT_ONCE = 16_000_000

#: Groups as text, the linked ids as packed numbers ``a << 32 | b``, and tokens of both sides as ``a << 32 | b``.
Alignment = tuple[str, bytes, int]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends: with its span, or by the bytes of all tokens so far if the span isn't as long as the token."""
    return np.where(np.diff(spans, prepend=0) == sizes, spans, np.cumsum(sizes))


class Aligner:
    """Aligns words, given the contents of both vocabulary files."""

    def __init__(self, byte_bpe: bytes, piece_bpe: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_bpe)
        letters = _byte_letters()
        self.a_bytes = {i: bytes(letters[c] for c in token) for token, i in self.a.get_vocab(False).items()
                        if all(c in letters for c in token)}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(m[1]) if (m := _BYTE.fullmatch(p)) else p.replace(_SPACE, " ").encode() for p in pieces]
        self.by_word = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        ids = 1 + max(*self.a.get_vocab().values(), len(pieces))
        self.written = np.array([f"{i}{sign}" for i in range(ids) for sign in _SIGNS], object)
        self.known: dict[str, Alignment | None] = {}

    def words(self, text: str) -> list[str]:
        """``text`` cut at single spaces, which belong to the word after them."""
        return _WORD.split(text) if self.by_word else [text]

    def align_words(self, words: Sequence[str]) -> list[Alignment | None]:
        """The alignment of a space and each word; None for words that a tokenizer alters."""
        joined = " ".join(words)
        text = f" {joined}"
        a, pieces = self.a.encode(text, add_special_tokens=False), self.b.encode(joined, return_type="proto").pieces
        a_ids, b_ids = a.ids, [p.id for p in pieces]
        b_tokens, whole = [self.b_bytes[i] for i in b_ids], text.encode()
        a_tokens = [] if text.isascii() else [self.a_bytes[i] for i in a_ids]
        if b"".join(b_tokens) == whole and (text.isascii() or b"".join(a_tokens) == whole):
            a_ends = np.fromiter((e for _, e in a.offsets), np.int64, len(a_ids))
            b_ends = np.fromiter((p.end + 1 for p in pieces), np.int64, len(b_ids))  # the space comes before the word
            if not text.isascii():  # tokens can hold parts of characters
                place = np.cumsum([0, *(len(c.encode()) for c in text)])
                a_ends = byte_ends(place[a_ends], np.fromiter(map(len, a_tokens), np.int64))
                b_ends = byte_ends(b_ends, np.fromiter(map(len, b_tokens), np.int64))
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
            to = np.searchsorted(cuts, ends)
            if to[-1] < len(cuts) and (cuts[to] == ends).all():
                return self._groups(a_ids, b_ids, *(np.searchsorted(x, cuts) + 1 for x in (a_ends, b_ends)), to + 1)
        if len(words) == 1:
            return [None]
        half = len(words) // 2
        return self.align_words(words[:half]) + self.align_words(words[half:])

    def _groups(self, a_ids: list[int], b_ids: list[int], a_to: np.ndarray, b_to: np.ndarray, to: np.ndarray) -> list[Alignment]:
        """Alignments of words, given where their groups end on both sides and which group is each word's last."""
        a_ids, b_ids, group = np.array(a_ids), np.array(b_ids), np.arange(len(a_to))
        links = (a_ids[a_to - 1] << 32 | b_ids[b_to - 1]).astype(np.int64).tobytes()
        # Each id is written with the sign after it.
        a_signs, b_signs = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_signs[a_to - 1] = _SIGNS.index("|")
        b_signs[b_to - 1] = _SIGNS.index(";")
        b_signs[b_to[to - 1] - 1] = _SIGNS.index("\n")
        order = np.argsort(np.concatenate([2 * np.repeat(group, np.diff(a_to, prepend=0)),
                                           2 * np.repeat(group, np.diff(b_to, prepend=0)) + 1]), kind="stable")
        written = np.concatenate([a_ids * len(_SIGNS) + a_signs, b_ids * len(_SIGNS) + b_signs])[order]
        groups = "".join(self.written[written].tolist()).split("\n")
        tokens = np.diff(a_to[to - 1], prepend=0) << 32 | np.diff(b_to[to - 1], prepend=0)
        return [(text, links[8 * start:8 * end], n)
                for text, (start, end), n in zip(groups[:-1], pairwise([0, *to.tolist()]), tokens.tolist(), strict=True)]

    def _found(self, words: set[str]) -> dict[str, Alignment | None]:
        """Alignments of at least these words."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > _KEPT:
            self.known, new = {}, words
        found, block, size = {}, [], 0
        for word in sorted(new, key=str.isascii):  # few blocks mix both kinds
            block.append(word)
            size += len(word)
            if size >= _BLOCK:
                found.update(zip(block, self.align_words(block), strict=True))
                block, size = [], 0
        if block:
            found.update(zip(block, self.align_words(block), strict=True))
        self.known.update((w, x) for w, x in found.items() if len(w) <= _KEPT_CHARS)
        return ChainMap(self.known, found)

    def align_texts(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text its tokens on both sides, groups, groups as text, and the linked ids ``a << 32 | b`` with how often each is linked."""
        split = [self.words(t) if t else [] for t in texts]
        known = self._found(set(chain.from_iterable(split)))
        for words in split:
            found = [known[w] for w in words]
            if not found or None in found:
                yield 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            groups, links, tokens = zip(*found, strict=True)
            linked = np.frombuffer(b"".join(links), np.int64)
            n_a, n_b = divmod(sum(tokens), 1 << 32)
            yield n_a, n_b, len(linked), ";".join(groups), *np.unique(linked, return_counts=True)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, n_a, n_b, n_groups, groups, links, times = zip(*rows, strict=True)
    pair = np.concatenate(links)
    pairs = pa.StructArray.from_arrays([pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)),
                                        pa.array(np.concatenate(times))], ["a", "b", "n"])
    starts = np.cumsum([0, *map(len, links)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), *[pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)], pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(starts, pairs)], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def _align(batches: Iterator[pa.RecordBatch], files: Broadcast) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(*files.value)
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // _PIECE)) + 1
        rows, size = [], 0
        for start, end in pairwise([0, *cuts.tolist(), len(ids)]):
            for doc_id, aligned in zip(ids[start:end], aligner.align_texts(texts[start:end].to_pylist()), strict=True):
                rows.append((doc_id, *aligned))
                size += len(aligned[3])
                if size >= _AT_ONCE:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): both tokenizers' tokens in groups, and the linked ids.

    ``byte_bpe`` is a byte-level BPE in the tokenizers format, ``piece_bpe`` a sentencepiece
    BPE model; both files are read here and sent to the tasks. Texts are encoded
    after a space and without special tokens, whose names in a text are plain text.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, ``links`` counts each pair of linked ids
    in the text. Null and empty texts, and those that a tokenizer alters, have no tokens: zeros,
    an empty text and no links. Repeated rows are aligned each; no rows give none.
    """
    files = []
    for path in (byte_bpe, piece_bpe):
        with open(path, "rb") as f:
            files.append(f.read())
    sent = docs.sparkSession.sparkContext.broadcast(files)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_align, files=sent), ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, is_best): how many links of all texts join the two ids, and whether no other ``a`` has more with ``b``.

    Of two linked tokens one ends with the other's bytes. So the table has at most a row per
    token and ending of it, however large the corpus is.
    """
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def with_support(aligned: DataFrame, max_broadcast: int = 4_000_000) -> DataFrame:
    """``aligned`` with n_links and, over the links of each text, n_best and count_sum.

    ``n_best`` are the links that are their ``b`` id's most usual ones, ``count_sum`` adds up
    the links' counts. The texts are aligned once, and the result is stored.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "numbered")
    counts = small(stored(link_counts(rows), "link-counts"), max_broadcast)
    sums = (rows.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    zero = F.lit(0).cast("long")
    return (rows.drop("links").join(sums, "row", "left").drop("row")
            .withColumns({c: F.coalesce(c, zero) for c in ("n_links", "n_best", "count_sum")}))
