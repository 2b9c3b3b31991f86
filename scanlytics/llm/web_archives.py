"""Deduplicated WARC archives of web pages.

Only small headers (page, payload digest, payload length) are shuffled by digest to
find the first page with each payload.  Pages that repeat a payload become
``revisit`` records which refer to that page's ``response`` record and hold no
payload.  Each task then writes its pages with fresh headers to archives of its own,
every record being a gzip member of its own, as WARC readers expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlytics.llm.files import new_file, open_file

ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 0
WARC_DATE = "2026-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str = WARC_DATE,
) -> DataFrame:
    """Writes a WARC record for every row of ``pages`` (``page_id, url, html``) when an action runs.

    Returns ``file, records, bytes`` per archive.  Payloads are the html in
    UTF-8; null counts as empty.  Of equal payloads of at least
    ``min_revisit_bytes`` bytes, the page with the smallest page_id gets the
    response record and the others refer to it; shorter payloads are always
    written.  A row without a page_id, or one that repeats page_id and payload
    of a response, is a response too.  ``date`` is the records' WARC-Date.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    headers = pages.where(F.length("payload") >= min_revisit_bytes).select("page_id", "digest")
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = headers.join(originals, "digest").where(F.col("page_id") > F.col("original")).distinct()
    return pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        lambda batches: _write(batches, folder, archive_bytes, date), "file string, records long, bytes long"
    )


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` for every record of ``files``.

    The length and digest of a response are those of the payload as read; a
    revisit has those of the payload it refers to, and a null payload.
    """
    return files.select("file").mapInArrow(
        lambda batches: _read(batches, folder),
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_id(kind: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {page_id} {digest}').urn}>"


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    digest = _digest(hashlib.sha1(payload).digest())
    # A line break inside a url would end its header.
    target = "".join((url or "").split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    kind = "response" if original is None else "revisit"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(kind, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": "" if page_id is None else page_id,
    }
    if original is not None:
        headers |= {"WARC-Refers-To": _record_id("response", original, digest), "WARC-Profile": _PROFILE, "Refers-To-Page-ID": original}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "original")), strict=True))
    row, number = next(rows, None), 0
    while row is not None:
        name = f"pages-{TaskContext.get().partitionId():06d}-{number:04d}.warc.gz"
        records = written = 0
        with new_file(folder, name) as archive:
            while row is not None and written < archive_bytes:
                member = gzip.compress(_record(*(value.as_py() for value in row), date), compresslevel=4, mtime=0)
                archive.write(member)
                records, written, row = records + 1, written + len(member), next(rows, None)
        number += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [written]})


def _members(stream) -> Iterator[bytes]:
    """The content of each gzip member in turn."""
    data = stream.read(1 << 20)
    while data:
        member, content = zlib.decompressobj(wbits=31), []
        while not member.eof:
            content.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(1 << 20)
            if not data and not member.eof:
                raise EOFError("an archive ends inside a record")
        yield b"".join(content)
        data = data or stream.read(1 << 20)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        rows, size = [], 0
        with open_file(folder, name) as stream:
            for record in _members(stream):
                rows.append(_parsed(record))
                size += len(record)
                if size > 1 << 23:
                    yield batch_of(rows)
                    rows, size = [], 0
        yield batch_of(rows)


def _number(value: str | None) -> int | None:
    return int(value) if value else None


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    same = headers["WARC-Type"] == "response"
    return (
        _number(headers.get("Page-ID")),
        headers["WARC-Target-URI"] or None,
        headers["WARC-Type"],
        _number(headers.get("Refers-To-Page-ID")),
        len(payload) if same else int(http.rpartition(b": ")[2]),
        _digest(hashlib.sha1(payload).digest()) if same else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload if same else None,
    )
