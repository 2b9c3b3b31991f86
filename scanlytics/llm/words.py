"""Hashes of words and word shingles, computed for whole Arrow batches at once.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z taken as a-z.  Its hash is 64 bits wide: a polynomial over random
values per byte, then mixed.  Texts go through in slices of a few megabytes, so
memory does not grow with the batch, and a very long text is cut between words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole width."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset where each begins; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _slices(data: np.ndarray, offsets: np.ndarray):
    """Cuts at text ends, or at a space where one text is longer than a slice."""
    at, end = 0, int(offsets[-1])
    while at < end:
        to = int(offsets[np.searchsorted(offsets, at + SLICE_BYTES, "right") - 1])
        if to <= at:
            text_end = int(offsets[np.searchsorted(offsets, at, "right")])
            to = min(at + SLICE_BYTES, text_end)
            while to < text_end and not _SPACE[data[to]]:
                ahead = min(to + SLICE_BYTES, text_end)
                spaces = np.flatnonzero(_SPACE[data[to:ahead]])
                to = to + int(spaces[0]) if len(spaces) else ahead
        yield at, to
        at = to


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a word begins."""
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = word[first]
    return np.flatnonzero(begins)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more entry at the end)."""
    data, offsets = utf8_bytes(column)
    hashes, starts = [], []
    for at, to in _slices(data, offsets):
        inner = offsets[(offsets > at) & (offsets < to)] - at
        part = data[at:to]
        begin = word_starts(part, np.concatenate([[0], inner, [to - at]]))
        if not len(begin):
            continue
        gaps = np.diff(np.append(begin, len(part)))
        place = np.arange(begin[0], len(part)) - np.repeat(begin, gaps)
        powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, dtype=np.uint64))
        hashes.append(mixed(np.add.reduceat(_BYTE[part[begin[0] :]] * powers[place], begin - begin[0])))
        starts.append(begin + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def distinct_sets(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, sorted, and where each text's set begins."""
    values = values.copy()
    for at, to in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if to - at > 1:
            values[at:to].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def shingle_sets(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted, and where each text's set begins.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    joined, size = np.zeros(len(hashes), np.uint64), len(hashes)
    for j in range(min(width, size)):
        joined[: size - j] += hashes[j:] * np.uint64(pow(_BASE, j + 1, 2**64))
    counts = np.diff(first)
    for text in np.flatnonzero((counts > 0) & (counts < width)).tolist():
        own = hashes[first[text] : first[text + 1]]
        weights = np.cumprod(np.full(len(own), _BASE, np.uint64))
        joined[first[text]] = (own * weights).sum() + np.uint64(len(own))
    shingles = np.where(counts < width, np.minimum(counts, 1), counts - width + 1)
    place = np.arange(size) - np.repeat(first[:-1], counts)
    return distinct_sets(mixed(joined[place < np.repeat(shingles, counts)]), np.concatenate([[0], np.cumsum(shingles)]))
