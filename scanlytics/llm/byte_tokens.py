"""Byte-level BPE encoding and decoding of texts by a reduction over halves.

A long text is halved down to pieces that a library encodes at once.  Two
neighbours are joined by encoding anew only a window around their boundary, which
grows on either side until it ends where the text is split wherever reading began:
after the last of a run of letters or digits, or before a space that follows
something else.  Such a place ends a match of the split pattern in both neighbours
and in the joined text, so the tokens outside the window stay as they are.

Joining is associative, so the halves can be reduced in any grouping; decoding
concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_CHARACTERS = 1 << 16

_WINDOW = 64
_ALWAYS_SPLIT = r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?= )"


class ByteTokenizer:
    """Encodes and decodes by a file of ranks (base64 token and rank per line)."""

    def __init__(self, rank_file: str, piece_characters: int = PIECE_CHARACTERS):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.always_split = regex.compile(_ALWAYS_SPLIT)
        self.piece_characters = piece_characters

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text."""
        return np.concatenate(self._reduced(text, 0, len(text))) if text else np.zeros(0, np.uint32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_ordinary(text), np.uint32)

    def _reduced(self, text: str, start: int, end: int) -> list[np.ndarray]:
        """Id arrays of text[start:end], in order."""
        if end - start <= self.piece_characters:
            return [self._ids(text[start:end])]
        middle = (start + end) // 2
        return self._joined(text, start, middle, end)

    def _joined(self, text: str, start: int, middle: int, end: int) -> list[np.ndarray]:
        left, right = self._reduced(text, start, middle), self._reduced(text, middle, end)
        from_, to, reach = start, end, _WINDOW
        while middle - reach > start:
            if found := self.always_split.search(text, middle - reach, middle):
                from_ = found.end()
                break
            reach *= 2
        reach = _WINDOW
        while middle + reach < end:
            if found := self.always_split.search(text, middle, middle + reach):
                to = found.end()
                break
            reach *= 2
        return [
            *_without_last(left, len(self._ids(text[from_:middle]))),
            self._ids(text[from_:to]),
            *_without_first(right, len(self._ids(text[middle:to]))),
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids, concatenated over halves."""
        if len(ids) <= self.piece_characters:
            return self.library.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _without_last(parts: list[np.ndarray], count: int) -> list[np.ndarray]:
    parts = list(parts)
    while count:
        cut = min(count, len(parts[-1]))
        parts[-1] = parts[-1][: len(parts[-1]) - cut]
        count -= cut
        if not len(parts[-1]):
            parts.pop()
    return parts


def _without_first(parts: list[np.ndarray], count: int) -> list[np.ndarray]:
    return [part[::-1] for part in _without_last([part[::-1] for part in parts[::-1]], count)][::-1]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``); null counts as empty text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, rank_file), f"doc_id {id_type}, ids array<int>")


def decode_documents(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` with the UTF-8 bytes of every row of ``tokens`` (``doc_id, ids``)."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode(batches, rank_file), f"doc_id {id_type}, ids array<int>, decoded binary"
    )


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500))


def _encode(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteTokenizer(rank_file)
    for batch in _small(batches):
        ids = [tokenizer.encode(text or "") for text in batch["text"].to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(own) for own in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteTokenizer(rank_file)
    for batch in _small(batches):
        decoded = [tokenizer.decode(ids.values.to_numpy()) for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
