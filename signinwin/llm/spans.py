"""Character spans found in a text, and their digests.

A span is ``(start, end, kind)`` in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa

Span = tuple[int, int, str]


def render(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of every span, by start and then by the order of ``kinds``."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], rank[x[2]], x[1])))


def span_columns(batches: Iterator[pa.RecordBatch], find: Callable[[str], tuple[list[Span], list[Span]]],
                 base: Sequence[str], kinds: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, text) to doc_id, a count per base kind, the digest of base spans, and all spans.

    ``find`` returns the base spans and the further ones of one text. A null
    text counts as empty.
    """
    for batch in batches:
        counts: dict[str, list[int]] = {k: [] for k in base}
        digests, rendered = [], []
        for text in batch.column("text"):
            first, more = find(text.as_py() or "")
            for k in base:
                counts[k].append(sum(s[2] == k for s in first))
            digests.append(hashlib.sha256(render(first, kinds).encode()).hexdigest())
            rendered.append(render(first + more, kinds))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(counts[k], pa.int64()) for k in base],
             pa.array(digests, pa.string()), pa.array(rendered, pa.string())],
            ["doc_id", *[f"n_{k}" for k in base], "base_sha256", "spans"])


def span_schema(base: Sequence[str]) -> str:
    return ", ".join(["doc_id BIGINT", *[f"n_{k} BIGINT" for k in base], "base_sha256 STRING", "spans STRING"])
