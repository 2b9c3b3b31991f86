"""Token ids of documents in files of length-delimited binary records.

A record is: the payload's length (8 bytes), the length's masked checksum (4), the
payload, the payload's masked checksum (4), all little-endian.  The checksum is
CRC-32, rotated and offset as in other record formats, so that checksums stored
inside checksummed data do no harm.  The payload is one byte saying whether there is
a doc_id, the doc_id (8), and the ids (2 bytes each if the vocabulary fits, else 4).

Documents are written in ascending doc_id order over all files.  Beside each file
lies an index with the position (8 bytes) of every record, so a reader can fetch
records in any shuffled order.
"""

from __future__ import annotations

import functools
import io
import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlytics.llm.files import new_file, open_file

CACHED_WORDS = 1_200_000

_HEAD = "<QI"
_NAME = "<?q"
_MARKS = (b".", b",", b";", b":", b"!", b"?")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def _all_letters(word: bytes) -> bool:
    """Whether the tokenizer, which composes and lower-cases characters, sees letters only."""
    if word.isalpha() or word.isascii():
        return word.isalpha()
    text = word.decode()
    return text.isalpha() and unicodedata.normalize("NFC", text).lower().isalpha()


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that marks word ends and never joins characters across white space.

    The ids of each distinct run between ASCII white space are computed once and then looked up.  When half of
    ``CACHED_WORDS`` are known, they become the older ones, of which only those that are met again stay.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.marks = {mark: np.array(self._ids([mark.decode()])[0], self.kind).tobytes() for mark in _MARKS}
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """The ids of each text, with ``end_id`` last; null counts as empty."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        every = words.flatten().dictionary_encode()
        distinct = self._looked_up(every.dictionary.cast(pa.binary()).to_pylist())
        offsets = np.cumsum([0, *map(len, distinct)]) // self.kind.itemsize
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(distinct), self.kind))).take(every.indices)
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        ends = (ids.offsets.to_numpy()[first] * self.kind.itemsize).tolist()
        data, end = ids.values.to_numpy().tobytes(), np.array([end_id], self.kind).tobytes()
        return [data[at:to] + end for at, to in zip(ends[:-1], ends[1:], strict=True)]

    def _looked_up(self, words: list[bytes]) -> list[bytes]:
        met = set(words)
        new = met.difference(self.known)
        again = {word: self.older[word] for word in new & self.older.keys()}
        if len(self.known) + len(new) > CACHED_WORDS // 2:
            again |= {word: self.known[word] for word in met & self.known.keys()}
            self.known, self.older = {}, self.known
        self.known.update(again)
        self._learn(new.difference(again))
        return list(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        """Encodes runs of letters many at a time, as each ends in the one token that ends a word.

        A run with a mark at its end is put together from both; all others are encoded one by one.
        """
        letters = list(filter(bytes.isalpha, words))
        others = words.difference(letters)
        marked = {word: word[:-1] for word in others if word[-1:] in _MARKS and len(word) > 1}
        single = []
        for word in others.union(marked.values()).difference(letters, self.known, marked):
            (letters if _all_letters(word) else single).append(word)
        for at in range(0, len(letters), 2000):
            some = letters[at : at + 2000]
            ids = np.array(self._ids([b" ".join(some).decode()])[0], self.kind)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) != len(some):  # a letter that the tokenizer does not know as one
                single.extend(some)
                continue
            self.known.update((word, ids[a:b].tobytes()) for word, a, b in zip(some, [0, *ends], ends, strict=False))
        # A mark joins others before it, so it stands alone after letters only.
        whole = [word for word, stem in marked.items() if stem not in self.known or not _all_letters(stem)]
        single.extend(whole)
        for at in range(0, len(single), 2000):
            some = single[at : at + 2000]
            encoded = self._ids([word.decode() for word in some])
            self.known.update((word, np.array(ids, self.kind).tobytes()) for word, ids in zip(some, encoded, strict=True))
        self.known.update((word, self.known[stem] + self.marks[word[-1:]]) for word, stem in marked.items() if word not in self.known)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed: int) -> WordEncoder:
    """The encoder of this process, which keeps the words it knows from one task to the next until the file is changed."""
    return WordEncoder(tokenizer_file)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the ids of every row of ``docs`` (``doc_id, text``), each with ``end_id`` last, when an action runs.

    Returns ``file, part, records, tokens, width`` per file; ``part`` numbers the
    files in doc_id order.  Null counts as empty text; rows without a doc_id come
    first, and rows that repeat a doc_id are in the order of their text's hash.
    """
    order = ["doc_id", "_hash"]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"))
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            lambda batches: _write(batches, folder, tokenizer_file, end_id),
            "file string, part long, records long, tokens long, width long",
        )
    )


def read_token_records(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` for every record of the written files; ``start`` counts the ids of all records before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("file", "width", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    spread = based.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(lambda batches: _read(batches, folder), "doc_id long, start long, ids binary")


def read_record(folder: str, file: str, number: int) -> tuple[int | None, bytes]:
    """The doc_id and id bytes of one record, found through the file's index."""
    with open_file(folder, f"{file}.index") as index:
        index.seek(8 * number)
        position = int.from_bytes(index.read(8), "little")
    with open_file(folder, file) as stream:
        stream.seek(position)
        return _next_record(stream)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    batches = (part for batch in batches for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)))
    batch = next(batches, None)
    if batch is None:
        return
    encoder, part = _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns), TaskContext.get().partitionId()
    name, positions, at, tokens = f"tokens-{part:06d}.records", [], 0, 0
    with new_file(folder, name) as stream:
        while batch is not None:
            encoded = encoder.encode(batch["text"], end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                payload = struct.pack(_NAME, doc_id is not None, doc_id or 0) + ids
                length = len(payload).to_bytes(8, "little")
                stream.write(length + masked_checksum(length).to_bytes(4, "little") + payload + masked_checksum(payload).to_bytes(4, "little"))
                positions.append(at)
                at += len(payload) + 16
                tokens += len(ids) // encoder.kind.itemsize
            batch = next(batches, None)
    with new_file(folder, f"{name}.index") as stream:
        stream.write(np.array(positions, "<u8").tobytes())
    row = {"file": [name], "part": [part], "records": [len(positions)], "tokens": [tokens], "width": [encoder.kind.itemsize]}
    yield pa.RecordBatch.from_pydict(row)


def _next_record(stream) -> tuple[int | None, bytes] | None:
    head = stream.read(12)
    if not head:
        return None
    length, check = struct.unpack(_HEAD, head)
    if masked_checksum(head[:8]) != check:
        raise ValueError("a record's length is damaged")
    payload = stream.read(length)
    if stream.read(4) != masked_checksum(payload).to_bytes(4, "little"):
        raise ValueError("a record's payload is damaged")
    named, doc_id = struct.unpack_from(_NAME, payload)
    return (doc_id if named else None), payload[struct.calcsize(_NAME) :]


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "ids"]
    for name, width, start in (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "width", "start")), strict=True)):
        rows, size = [], 0
        with open_file(folder, name) as stream:
            reader = io.BufferedReader(stream, 1 << 20)
            while (record := _next_record(reader)) is not None:
                doc_id, ids = record
                rows.append((doc_id, start, np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()))
                start += len(ids) // width
                size += len(ids)
                if size > 1 << 22:
                    yield _batch(rows, names)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
