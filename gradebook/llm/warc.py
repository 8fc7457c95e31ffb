"""WARC archives with a two-level capture index.

Pages are written as gzipped WARC records, several per file.  Every capture
gets a line with its key (the URL with the host reversed), file, offset and
length.  The lines are sorted by key into compressed blocks, and a sparse
directory keeps the first and last key of each block.  A lookup searches the
directory, then one block, and reads only the byte range of the record.

Of records with equal payloads of at least ``least`` bytes, the one with the
largest page id holds the payload; the others are revisits that refer to it
and keep its length in their HTTP headers.  A null page is an empty payload, a
null URL has an empty key, and pages without an id cannot be referred to.

A task that runs again writes new files; only files named in the written
capture table count, so lost executors leave no wrong records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradebook.llm.frames import written

FILE_BYTES = 1 << 30
BLOCK_LINES = 1_000
ENTRY = "key string, page_id long, file string, offset long, length long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


@dataclass
class Archive:
    """Where the archives lie, and the sparse directory: first, last, file, offset, length of each block."""
    root: str
    directory: DataFrame


def url_key(url: str | None) -> str:
    """``http://www.example.org/a`` becomes ``org,example,www)/a``."""
    match = re.match(r"(?s)[^:/?#]*://([^/?#]*)(.*)", url or "")
    return ",".join(reversed(match[1].lower().split("."))) + ")" + match[2] if match else url or ""


def _files(root: str) -> tuple[FileSystem, str]:
    """The store of the shared folder, local or remote, and the folder's path in it."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", root))


def _record(page_id, url, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "")[10:-1]).lstrip("-").isdigit() else None
    response = fields["WARC-Type"] == "response"
    size = len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = hashlib.sha1(payload).hexdigest() if response else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload if response else None


def _write_records(root: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _files(root)
        out, name, at = None, "", 0
        for batch in batches:
            entries = []
            for page_id, url, html, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at > FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/records/{name}", compression=None)
                data = gzip.compress(_record(page_id, url, (html or "").encode(), size, digest, refers_to, date), 4)
                out.write(data)
                entries.append({"key": url_key(url), "page_id": page_id, "file": name, "offset": at, "length": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(entries, schema=_ENTRY)
        if out:
            out.close()
    return run


_ENTRY = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_PLACE = pa.schema([("first", pa.string()), ("last", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _write_blocks(root: str):
    """Sorted capture lines into compressed blocks of one index file; yields the directory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _files(root)
        out, name, at = None, f"{uuid.uuid4().hex}.idx", 0
        for batch in batches:
            out = out or store.open_output_stream(f"{folder}/index/{name}", compression=None)
            places = []
            for start in range(0, batch.num_rows, BLOCK_LINES):
                block = batch.slice(start, BLOCK_LINES)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as stream:
                    stream.write_batch(block)
                data = gzip.compress(sink.getvalue().to_pybytes(), 4)
                out.write(data)
                places.append({"first": block["key"][0].as_py(), "last": block["key"][-1].as_py(), "file": name, "offset": at, "length": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(places, schema=_PLACE)
        if out:
            out.close()
    return run


def _ranges(root: str, kind: str, batch: pa.RecordBatch) -> Iterator[bytes]:
    """Decompressed byte ranges of the rows' files; neighbouring rows of one file share an open file."""
    store, folder = _files(root)
    name, source = None, None
    for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
        if file != name:
            if source:
                source.close()
            name, source = file, store.open_input_file(f"{folder}/{kind}/{file}")
        yield gzip.decompress(source.read_at(length, offset))
    if source:
        source.close()


def _read_blocks(root: str, keys: list[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in _ranges(root, "index", batch):
                for block in pa.ipc.open_stream(data):
                    if keys is not None:  # binary search in the sorted block
                        column, found = block["key"].to_pylist(), []
                        for key in keys:
                            i = bisect_left(column, key)
                            while i < len(column) and column[i] == key:
                                found.append(i)
                                i += 1
                        block = block.take(pa.array(found, pa.int64()))
                    yield block
    return run


def _read_records(root: str):
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [_parse(data) for data in _ranges(root, "records", batch.slice(start, 500))]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
    return run


def write_archive(pages: DataFrame, root: str, least: int = 1000) -> Archive:
    """Write all pages (page_id, url, html) below a new folder ``root`` and index them."""
    spark = pages.sparkSession
    store, folder = _files(root)
    for kind in ("records", "index"):
        store.create_dir(f"{folder}/{kind}", recursive=True)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.octet_length(html).cast("long").alias("size"),
                        F.sha1(html.cast("binary")).alias("digest"))
    shared = (rows.filter(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1 and holder is not null").select("digest", "holder"))
    refers_to = F.when((F.col("size") >= least) & ~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    ready = (rows.join(shared, "digest", "left").withColumn("refers_to", refers_to)
             .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = written(spark, ready.mapInArrow(_write_records(root, date), ENTRY), f"{root}/captures")
    order = ["key", "page_id", "file", "offset"]
    directory = (captures.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(_write_blocks(root), "first string, last string, file string, offset long, length long"))
    return Archive(root, written(spark, directory, f"{root}/directory"))


def _records(archive: Archive, entries: DataFrame) -> DataFrame:
    return (entries.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(_read_records(archive.root), RECORD))


def read_archive(archive: Archive) -> DataFrame:
    """Every record, found through the index."""
    return _records(archive, archive.directory.mapInArrow(_read_blocks(archive.root, None), ENTRY))


def find_captures(archive: Archive, urls: list[str]) -> DataFrame:
    """The records of a few URLs: only blocks whose key range holds one of them are read."""
    keys = sorted({url_key(u) for u in urls})
    near = F.exists(F.array(*(F.lit(k) for k in keys)), lambda k: (F.col("first") <= k) & (k <= F.col("last")))
    return _records(archive, archive.directory.filter(near).mapInArrow(_read_blocks(archive.root, keys), ENTRY))
