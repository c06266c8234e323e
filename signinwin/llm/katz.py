"""Language-model scores by Katz backoff over word pairs.

A word that followed its predecessor in the training texts has the pair's count,
discounted by Good-Turing, over the predecessor's. What the discounts leave goes
to the words that never followed it: their chance is looked up one level down, among
single words, times the predecessor's backoff weight, which makes all chances add up to exactly 1. Single
words are discounted alike, and what is left there belongs to unknown ones.

No task ever holds the model. Texts are stored in chunks of bounded size, a file each. Every chunk sends its
different words to be counted, then its pairs, but for those after words that no other
chunk has. The counts come back as bare lists in the order in which the pairs were sent, together with
the backoff weights that the chunk can't work out itself. A task reads its chunk's part and
scores every token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from ..session import default_parallelism, run_dir
from .tables import stored

SCORES = ("doc_id BIGINT, learned BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, "
          "score DOUBLE")
PAIRS = ("chunk BIGINT, cell BIGINT, contexts ARRAY<BIGINT>, words ARRAY<BIGINT>, times ARRAY<INT>, counts ARRAY<BIGINT>, "
         "alone ARRAY<BIGINT>")
#: Counts up to this one are discounted.
MOST = 5
_SEEN = [f"n{r}" for r in range(1, MOST + 2)]
COUNTED = ("kind STRING, chunk BIGINT, cell BIGINT, elsewhere ARRAY<BIGINT>, context BIGINT, count BIGINT, below DOUBLE, "
           + ", ".join(f"{c} BIGINT" for c in _SEEN))
#: Part of a count that every context keeps for words that never followed it, beside what discounts leave.
SPARE = 0.1
#: Pairs of a context that occurs more often than this spread over several tasks.
_HOT = 1_000_000
#: Words that make up one in so many tokens have short ids, which halves what is shuffled. There can't be more of them than this.
_COMMON = 1 << 20


def _word_id(word: bytes) -> int:
    return ~(xxh3_64_intdigest(word) >> 1)  # below 0, unlike short ids


#: No word holds white space, so these are the ids of no word.
START, END = _word_id(b" "), _word_id(b"\n")


_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A number per byte, the same for a capital letter A-Z and its small one.
_CODES = np.array([xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
#: Words up to this many bytes have polynomials of their bytes as ids. Those of longer ones could be made to collide.
_LONG = 512
_POWERS = np.multiply.accumulate(np.full(_LONG, 0x9E3779B97F4A7C15, np.uint64))
#: Bytes of text whose words are found at once.
_PIECE = 1 << 20


def _words(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words of texts that lie one after the other, and how many each text has. ``ends`` tells where the texts end."""
    inside = ~_IS_SPACE[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = ends[:-1][ends[:-1] < len(text)]
    begins[starts] = inside[starts]
    sizes = np.diff(np.searchsorted(np.flatnonzero(begins), ends), prepend=0)
    letters, first = text[inside], np.flatnonzero(begins[inside])
    if not len(first):
        return np.empty(0, np.int64), sizes
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    ids = np.add.reduceat(_CODES[letters] * _POWERS[np.minimum(place, _LONG - 1)], first)
    ids = (ids ^ (ids >> np.uint64(32))) * _POWERS[0]
    ids = ~((ids ^ (ids >> np.uint64(29))) >> np.uint64(1)).view(np.int64)
    for i in np.flatnonzero(lengths > _LONG):
        ids[i] = _word_id(letters[first[i]:first[i] + lengths[i]].tobytes().lower())
    return ids, sizes


def discounts(seen: Sequence[int]) -> list[float]:
    """What share of counts 1 to ``MOST`` Good-Turing keeps, if ``seen[r - 1]`` things occur r times.

    Where there are too few things for that, fewer counts are discounted; if it doesn't
    even work for the counts 1 and 2, half a count is taken off each.
    """
    for k in range(MOST, 1, -1):
        if not all(seen[:k + 1]):
            continue
        common = (k + 1) * seen[k] / seen[0]
        if common >= 1:
            continue
        kept = [((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common) for r in range(1, k + 1)]
        if all(0 < d < 1 for d in kept):
            return kept + [1.0] * (MOST - k)
    return [1 - 0.5 / r for r in range(1, MOST + 1)]


def _kept(counts: np.ndarray, kept: Sequence[float]) -> np.ndarray:
    """Discounted counts."""
    return counts * np.array([0.0, *kept, 1.0])[np.minimum(counts, MOST + 1)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Neighbouring rows of the same chunk together."""
    held: list[pa.RecordBatch] = []
    chunk = -1
    for batch in batches:
        ids = batch.column("chunk").to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]):
            if start == end:
                continue
            if held and ids[start] != chunk:
                yield chunk, held
                held = []
            chunk = int(ids[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield chunk, held


def _tokens(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids of all texts one after the other, each with its end; tokens per text; whether a token teaches."""
    out, sizes = [], []
    for batch in rows:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        pieces = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // _PIECE)) + 1
        for start, end in pairwise([0, *pieces.tolist(), len(texts)]):
            words, n = _words(data[offsets[start]:offsets[end]], offsets[start + 1:end + 1] - offsets[start])
            tokens = np.full(len(words) + len(n), END)
            tokens[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words
            out.append(tokens)
            sizes.append(n + 1)
    learned = np.concatenate([r.column("learned").to_numpy(zero_copy_only=False) for r in rows])
    per_text = np.concatenate(sizes)
    return np.concatenate(out), per_text, np.repeat(learned, per_text)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, rows in _chunks(batches):
        tokens, _, learned = _tokens(rows)
        words, at = np.unique(tokens, return_inverse=True)
        times = np.bincount(at, learned).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), chunk)), pa.array(words), pa.array(times)],
                                         ["chunk", "word", "times"])


def _part(folder: str, chunk: int) -> pa.Table | None:
    """A chunk's part of a table partitioned by chunk; None if it has none."""
    uri = folder if re.match(r"\w+:", folder) else f"file://{folder}"
    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))
    path = f"{path}/chunk={chunk}"
    return pq.read_table(path, filesystem=store, use_threads=False) if store.get_file_info(path).type != fs.FileType.NotFound else None


@dataclass
class _Chunk:
    """A chunk's tokens as places in its vocabulary. The place after the last stands for the start of a text."""

    names: np.ndarray     # word ids by place, short ones for common words
    counts: np.ndarray    # how often the word of each place occurs in all training texts
    followed: np.ndarray  # how often each place is a context there
    alone: np.ndarray     # whether no other chunk has the word of the place
    places: np.ndarray    # the word of each token
    sizes: np.ndarray     # tokens of each text
    pairs: np.ndarray     # different pairs, as context * len(names) + word
    pair: np.ndarray      # the pair of each token
    times: np.ndarray     # how often each pair occurs in the chunk's training texts

    def sent(self, cells: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs to be counted with those of other chunks, in order of their cells, and the cell of each."""
        context, word = np.divmod(self.pairs, len(self.names))
        sent = np.flatnonzero(~self.alone[context])
        context, word = context[sent], word[sent]
        cell = (self.names[context] + self.names[word] % (self.followed[context] // _HOT + 1)) % cells
        order = np.argsort(cell, kind="stable")
        return sent[order], cell[order]


def _numbered(rows: list[pa.RecordBatch], chunk: int, words: str, common: np.ndarray) -> _Chunk:
    tokens, sizes, learned = _tokens(rows)
    table = _part(words, chunk)
    order = np.argsort(table["word"].to_numpy())
    vocabulary, counts = table["word"].to_numpy()[order], table["count"].to_numpy()[order]
    places = np.searchsorted(vocabulary, tokens).astype(np.int32)
    del tokens
    contexts = np.roll(places, 1)
    contexts[np.cumsum(sizes) - sizes] = len(vocabulary)
    short = np.minimum(np.searchsorted(common, vocabulary), len(common) - 1)
    names = np.append(np.where(common[short] == vocabulary, short, vocabulary), START)
    pairs, pair = np.unique(contexts.astype(np.int64) * len(names) + places, return_inverse=True)
    end = np.searchsorted(vocabulary, END)  # a text starts as often as it ends
    alone = table["alone"].to_numpy()[order]
    return _Chunk(names, counts, np.append(counts, counts[end]), np.append(alone, alone[end]), places, sizes, pairs,
                  pair.astype(np.int32), np.bincount(pair, learned).astype(np.int64))


def _count_pairs(batches: Iterator[pa.RecordBatch], words: str, common: Broadcast, cells: int) -> Iterator[pa.RecordBatch]:
    """A row per chunk and cell of contexts, with the pairs to be counted; ``alone`` tells how many others occur once, twice and so on."""
    for chunk, rows in _chunks(batches):
        c = _numbered(rows, chunk, words, common.value)
        alone = np.bincount(c.times[c.alone[c.pairs // len(c.names)]], minlength=MOST + 2)[1:MOST + 2]
        sent, cell = c.sent(cells)
        context, word = np.divmod(c.pairs[sent], len(c.names))
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        ends = np.append(starts, len(cell)).astype(np.int32)
        counts = np.where(c.names[word] >= 0, 0, c.counts[word])  # sent once, with the short ids
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x))
                 for x in (c.names[context], c.names[word], c.times[sent].astype(np.int32), counts)]
        names = [f.split()[0] for f in PAIRS.split(", ")]
        n = len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, chunk)), pa.array(cell[starts]), *lists,
                                          pa.nulls(n, pa.list_(pa.int64()))], names)
        nothing = [pa.array([None], x.type) for x in lists]
        yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([chunk % cells]), *nothing, pa.array([alone.tolist()])], names)


def _count_cell(rows: pa.Table, common_counts: Broadcast, one: Sequence[float], total: int) -> pa.Table:
    """Counts of a cell's pairs over all chunks, as rows of three kinds.

    ``context`` adds up what follows a context, ``counts`` tells a chunk how often other chunks have each pair
    that it sent, and ``asked`` is a context whose backoff weight it needs. Pairs that were counted where they
    occur come as a ``context`` without a name.
    """
    context, word, times, single = (pc.list_flatten(rows[c]).to_numpy() for c in ("contexts", "words", "times", "counts"))
    lengths = pc.fill_null(pc.list_value_length(rows["contexts"]), 0).to_numpy()
    chunk = np.repeat(rows["chunk"].to_numpy(), lengths)
    alone = np.array([x for x in rows["alone"].to_pylist() if x], np.int64).reshape(-1, MOST + 1).sum(0)
    tables = [("context", {"context": [None], **{c: alone[[i]] for i, c in enumerate(_SEEN)}})]
    if len(context):
        order = np.lexsort((word, context))
        context, word, times, single, chunk = (x[order] for x in (context, word, times.astype(np.int64), single, chunk))
        starts = np.flatnonzero(np.append(True, (np.diff(context) != 0) | (np.diff(word) != 0)))
        sums = np.add.reduceat(times, starts)
        count = np.repeat(sums, np.diff(starts, append=len(context)))
        elsewhere = np.empty_like(count)
        elsewhere[order] = count - times
        filled = lengths > 0
        asked = np.unique(np.stack([chunk, context])[:, count == 0], axis=1)
        tables += [("counts", {"chunk": rows["chunk"].to_numpy()[filled], "cell": rows["cell"].to_numpy()[filled],
                               "elsewhere": np.split(elsewhere, np.cumsum(lengths[filled])[:-1])}),
                   ("asked", {"chunk": asked[0], "context": asked[1]})]
        starts, sums = starts[sums > 0], sums[sums > 0]
        if len(starts):
            word, single = word[starts], single[starts].copy()
            short = word >= 0
            single[short] = common_counts.value[word[short]]
            first = np.flatnonzero(np.diff(context[starts], prepend=context[starts[0]] - 1))
            tables.append(("context", {
                "context": context[starts][first], "count": np.add.reduceat(sums, first),
                "below": np.add.reduceat(_kept(single, one) / (total + SPARE), first),
                **{c: np.add.reduceat((sums == r).astype(np.int64), first) for r, c in enumerate(_SEEN, 1)}}))
    fields = [f.split() for f in COUNTED.split(", ")[1:]]
    types = {"DOUBLE": pa.float64(), "BIGINT": pa.int64(), "ARRAY<BIGINT>": pa.list_(pa.int64())}
    sized = [(kind, columns, len(next(iter(columns.values())))) for kind, columns in tables]
    return pa.concat_tables(pa.table({"kind": pa.array([kind] * n, pa.string())} | {
        c: pa.array(columns[c], types[t]) if c in columns else pa.nulls(n, types[t]) for c, t in fields})
        for kind, columns, n in sized)


@dataclass(frozen=True)
class _Totals:
    """What holds for the whole model."""

    total: int        # training tokens
    different: int    # different ones
    one: list[float]  # what the discounts keep of counts of single words
    two: list[float]  # and of pairs
    unknown: float    # the chance of a word that isn't in the training texts


def _weights(c: _Chunk, single: np.ndarray, two: Sequence[float]) -> np.ndarray:
    """The backoff weight of each context, right for those that no other chunk has."""
    seen = np.flatnonzero(c.times)
    context, word = c.pairs[seen] // len(c.names), c.pairs[seen] % len(c.names)
    follows = _kept(c.times[seen], two) / (c.followed[context] + SPARE)
    left, below = (1 - np.bincount(context, x, len(c.names)) for x in (follows, single[word]))
    return left / below


def _score(batches: Iterator[pa.RecordBatch], words: str, answers: str, common: Broadcast, cells: int,
           m: _Totals) -> Iterator[pa.RecordBatch]:
    for chunk, rows in _chunks(batches):
        c = _numbered(rows, chunk, words, common.value)
        # One level down first: the chance of each word by itself.
        single = np.where(c.counts > 0, _kept(c.counts, m.one) / (m.total + SPARE), m.unknown)
        times, weights = c.times.copy(), _weights(c, single, m.two)
        if (table := _part(answers, chunk)) is not None:
            counts = table.filter(pc.is_valid(table["cell"])).sort_by("cell")
            times[c.sent(cells)[0]] += pc.list_flatten(counts["elsewhere"]).to_numpy()
            asked = table.filter(pc.is_null(table["cell"]))
            order = np.argsort(c.names)
            weights[order[np.searchsorted(c.names, asked["context"].to_numpy(), sorter=order)]] = asked["weight"].to_numpy()
        context, word = c.pairs // len(c.names), c.pairs % len(c.names)
        follows = _kept(times, m.two) / (c.followed[context] + SPARE)
        chance = np.log10(np.where(times > 0, follows, weights[context] * single[word]))[c.pair]
        base = np.log10((c.counts + 0.1) / (m.total + 0.1 * (m.different + 1)))[c.places]
        first = np.cumsum(c.sizes) - c.sizes
        known, base, chance = (np.add.reduceat(x, first) for x in ((c.counts > 0)[c.places].astype(np.int64), base, chance))
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([r.column("doc_id") for r in rows]), pa.concat_arrays([r.column("learned") for r in rows]),
             pa.array(c.sizes), pa.array(known), pa.array(np.full(len(c.sizes), m.total)), pa.array(base), pa.array(chance)],
            [f.split()[0] for f in SCORES.split(", ")])


def _stored_by_chunk(df: DataFrame, name: str) -> str:
    path = run_dir(df.sparkSession, name)
    df.repartition("chunk").write.partitionBy("chunk").parquet(path, compression="zstd")
    return path


def katz_scores(docs: DataFrame, learn: Column, chunk_bytes: int = 10_000_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): log10 probabilities under a model of the rows that fulfil ``learn``.

    Tokens are words parted by ASCII white space, A-Z in lower case, and one end per text. Columns are
    those of ``SCORES``: ``n_known`` tokens occur in the training texts, which have ``train_tokens`` in all;
    ``score`` is the model's, ``base_score`` that of single words with a tenth added to each count. Null and empty
    texts are only an end. Repeated rows count and are scored each. If nothing is learned, every
    token is unknown for certain and scores are 0. A task holds about ``chunk_bytes`` of
    text, or one text if that is longer.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    n, size = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    per_chunk = max(1, int(chunk_bytes * n / max(1, size or 0)))
    # A chunk is named by the number of its first row. A file each, it is always read as a whole.
    row = F.monotonically_increasing_id()
    chunk = row - row.bitwiseAND(F.lit((1 << 33) - 1)) % per_chunk
    path = run_dir(spark, "chunks")
    rows.withColumn("chunk", chunk).write.option("maxRecordsPerFile", per_chunk).parquet(path, compression="zstd")
    rows = spark.read.schema("doc_id BIGINT, text STRING, learned BOOLEAN, chunk BIGINT").parquet(path)

    same_word = Window.partitionBy("word")
    counted = (rows.mapInArrow(_count_words, "chunk BIGINT, word BIGINT, times BIGINT")
               .withColumn("first", F.row_number().over(same_word.orderBy("chunk")) == 1)
               .select("chunk", "word", "first", F.sum("times").over(same_word).alias("count"),
                       (F.count("*").over(same_word) == 1).alias("alone")))
    words = _stored_by_chunk(counted, "word-counts")
    once = spark.read.schema("word BIGINT, first BOOLEAN, count BIGINT, chunk BIGINT").parquet(words).where("first")
    singles = once.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), *[F.count_if(F.col("count") == r) for r in range(1, MOST + 2)]).first()
    total, one = singles[0], discounts(singles[2:])
    left = sum((1 - d) * r * seen for r, (d, seen) in enumerate(zip(one, singles[2:], strict=False), 1))
    top = once.where(F.col("count") >= max(1, total) / _COMMON).select("word", "count").toArrow().sort_by("word")
    common = spark.sparkContext.broadcast(top["word"].to_numpy() if len(top) else np.array([START]))
    common_counts = spark.sparkContext.broadcast(top["count"].to_numpy())

    # All pairs of a context lie in one cell, or in a few if they are many. A cell has some million pairs at most.
    cells = max(8 * default_parallelism(spark), total // 2_000_000)

    def count_cell(rows: pa.Table) -> pa.Table:
        return _count_cell(rows, common_counts, one, total)

    found = stored(rows.mapInArrow(partial(_count_pairs, words=words, common=common, cells=cells), PAIRS)
                   .groupBy("cell").applyInArrow(count_cell, COUNTED), "pairs")
    contexts = found.where("kind = 'context'").groupBy("context").agg(*[F.sum(c).alias(c) for c in ("count", "below", *_SEEN)])
    two = discounts(found.where("kind = 'context'").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in _SEEN]).first())
    spare = sum(((1 - d) * r * F.col(f"n{r}") for r, d in enumerate(two, 1)), F.lit(SPARE)) / (F.col("count") + SPARE)
    weights = (found.where("kind = 'asked'").select("chunk", "context").join(contexts, "context")
               .select("chunk", "context", (spare / (1 - F.col("below"))).alias("weight")))
    answers = _stored_by_chunk(found.where("kind = 'counts'").select("chunk", "cell", "elsewhere")
                               .unionByName(weights, allowMissingColumns=True), "pair-counts")
    model = _Totals(total, singles[1], one, two, 1 - (total - left) / (total + SPARE))
    return rows.mapInArrow(partial(_score, words=words, answers=answers, common=common, cells=cells, m=model), SCORES)
