"""Web archives: WARC files with an index, and ranged reads of selected records.

Writing makes the index first-hand: each task writes one archive and returns the
offset, length, URL and digest of every record. Reading starts from the index:
selected records are sorted by place and neighbours coalesced into one byte range,
so a task reads few long ranges instead of many short ones.

Every record is its own gzip member, as the format asks, and holds an HTTP
response. Records whose payload an earlier page already has are ``revisit``
records: they keep the HTTP header, which states the payload's length, and refer
to the record with the body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import default_parallelism, run_dir
from .tables import stored

INDEX = ("page_id BIGINT, url STRING, payload_digest STRING, record_type STRING, file STRING, "
         "offset BIGINT, length BIGINT")
RECORDS = ("page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT, "
           "payload BINARY")
#: The WARC format asks for a capture time; the pages carry none.
_DATE = "1970-01-01T00:00:00Z"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record, a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes | None]:
    """The row of ``RECORDS`` that a record holds; ``ValueError`` if its body doesn't fit its digest."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, body = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(body) != size or payload_digest(body) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "<>")[1:-1].removeprefix(_ID)
        return int(number) if number else None

    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To"), None if revisit else body


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to one new archive. A repeated task writes another; the index names the one that counts."""
    store, path = fs.FileSystem.from_uri(folder)
    out, name, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
    try:
        for batch in batches:
            if out is None:
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            rows = []
            for page_id, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first_page")),
                                                 strict=True):
                page, first_page = page_id.as_py(), first.as_py()
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                refers_to = first_page if first_page != page else None
                data = gzip.compress(record(page, url.as_py(), payload, refers_to), 6, mtime=0)
                out.write(data)
                rows.append((page, url.as_py(), payload_digest(payload), "response" if refers_to is None else "revisit",
                             f"{folder}/{name}", at, len(data)))
                at += len(data)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             [f.split()[0] for f in INDEX.split(", ")])
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the stored index.

    The payload is the html in UTF-8, empty if null. Of payloads that are equal
    and have at least ``min_revisit_bytes``, the one with the smallest page_id is
    written in full; the others refer to it. Rows without a page_id are always
    written in full. ``folder`` is a URI that all executors reach; by default it
    lies in the cluster's shared folder.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    folder = re.sub(r"^file:/(?!/)", "file:///", folder)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    payload = F.coalesce("html", F.lit(""))
    # Equal payloads meet by digest in a narrow table; only repeated ones come back to the pages.
    seen = (pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= min_revisit_bytes))
            .select("page_id", F.sha1(payload).alias("digest")))
    repeated = seen.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1")
    later = seen.join(repeated, "digest").where("page_id > first_page").select("page_id", "digest", "first_page").distinct()
    rows = (pages.withColumn("digest", F.sha1(payload)).join(later, ["page_id", "digest"], "left")
            .select("page_id", "url", "html", F.coalesce("first_page", "page_id").alias("first_page")))
    return stored(rows.mapInArrow(partial(_write, folder=folder), INDEX), "warc-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for file, start, length, records in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size", "records")),
                                                strict=True):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as f:
                data = f.read_at(length, start)
            rows = [parse_record(zlib.decompress(data[r["offset"] - start:r["offset"] - start + r["length"]], 31))
                    for r in records]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names)


def read_records(selected: DataFrame, max_gap: int = 65_536, range_bytes: int = 4_000_000,
                 task_bytes: int = 64_000_000) -> DataFrame:
    """The records that rows of an index select, read by byte range (columns: ``RECORDS``).

    Records of one archive share a range if at most ``max_gap`` unwanted bytes lie
    between them; ranges are cut about every ``range_bytes``, and a task reads about ``task_bytes``.
    Bodies are checked against their digests. Rows selected twice are read twice; no rows give none.
    """
    place = Window.partitionBy("file").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(place)
    cut = F.sum(F.when(gap <= max_gap, 0).otherwise(1)).over(place)
    ranges = (selected.select("file", "offset", "length").withColumn("run", cut)
              .groupBy("file", "run", F.floor(F.col("offset") / range_bytes).alias("part"))
              .agg(F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("stop"),
                   F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records")))
    # The index is small, the records aren't: tasks are dealt by what they read.
    total = selected.agg(F.sum("length")).first()[0] or 0
    parts = max(default_parallelism(selected.sparkSession), -(-total // task_bytes))
    return (ranges.select("file", "start", (F.col("stop") - F.col("start")).alias("size"), "records").repartition(parts)
            .mapInArrow(_read, RECORDS))
