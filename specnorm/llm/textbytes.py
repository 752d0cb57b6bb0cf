"""Vectorised helpers over the UTF-8 bytes of a batch of texts.

Operators that must see every word of every text run inside Spark tasks on Arrow batches.
These helpers work on the batch's own buffers, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text comes alone. Bounds the memory of a task.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 16

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Odd multiplier that orders what it combines.
BASE = np.uint64(0x9E3779B97F4A7C15)

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that are separated by ASCII white space only.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of at most `limit` text bytes (or one text) and SLICE_TEXTS texts.

    Yields the slice, its text bytes back to back, and the n + 1 offsets of its texts.
    A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null("")
        if not len(texts):
            continue
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            last = min(last, first + SLICE_TEXTS)
            yield batch.slice(first, last - first), held[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every maximal run of `kept` bytes, and how many runs come before each text.

    Runs never cross texts. The third array has n + 1 entries, like the offsets.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kept[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] = inside[1:-1][cut]
    ends[cut - 1] = inside[1:-1][cut - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes."""
    if not len(first):
        return np.zeros(0, np.uint64)
    length = end - first
    powers = np.cumprod(np.full(int(length.max()), BASE, np.uint64))
    starts = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(starts, length)
    values = _BYTE_VALUES[data[np.repeat(first, length) + within]] * powers[within]
    return mix(np.add.reduceat(values, starts))


def runs_of(hashes: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every `length` consecutive words within a text, and the index of their first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * BASE + hashes[k : k + n]
    whole = np.ones(n, bool)
    for k in range(1, length):
        cut = before[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at
