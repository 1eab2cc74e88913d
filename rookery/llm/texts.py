"""Texts of an Arrow batch as one byte array, and vectorised hashes of their words and windows.

Every function here works on the UTF-8 bytes of many documents at once, so the
cost of a task is a few numpy passes over its text and not a Python loop over
words. Slices are bounded in bytes, which bounds the memory of a task whatever
the batch size; a document longer than the bound gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

# ASCII letters A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# The bytes of the white space that separates words: blank and \t to \r.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and the start of each text, with the end as last entry."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or a single longer document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, first = np.cumsum(sizes), 0
        while first < len(sizes):
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number modulo 2**64."""
    low, high = np.full(4096, base, dtype=np.uint64), np.full(n // 4096 + 1, pow(base, 4096, 1 << 64), dtype=np.uint64)
    low[0] = high[0] = 1
    return np.multiply.outer(np.multiply.accumulate(high), np.multiply.accumulate(low)).ravel()[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class SpanHash:
    """64-bit hashes of any byte spans of one array: equal bytes give equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(MULTIPLIER, len(data)), out=self.sums[1:])
        self.back = powers(pow(MULTIPLIER, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each window of ``width`` bytes, by its start; not mixed."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * self.back[:n]


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes; runs never cross a text start."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    finish = inside.copy()
    finish[:-1] &= ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begin[cuts] = inside[cuts]
    finish[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begin), np.flatnonzero(finish) + 1


def words(data: np.ndarray, starts: np.ndarray, member: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``member`` bytes (by default all but white space), A-Z lower-cased.

    Returns their hashes, byte starts and ends, and the first word of each text.
    The last array has one entry more than there are texts, so text ``i`` owns
    the words from entry ``i`` up to entry ``i + 1``.
    """
    begin, end = runs(member[data], starts)
    hashes = SpanHash(LOWER[data]).of(begin, end) if len(begin) else np.zeros(0, dtype=np.uint64)
    return hashes, begin, end, np.searchsorted(begin, starts)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and the text each belongs to; a shorter text is one shingle."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), np.where(counts >= width, counts - width + 1, 0))
    if len(text):
        before = np.concatenate(([0], np.cumsum(np.where(counts >= width, counts - width + 1, 0))[:-1]))
        at = np.arange(len(text)) - before[text] + first[text]
        out = np.zeros(len(at), dtype=np.uint64)
        for step in range(width):
            out = out * np.uint64(MULTIPLIER) + hashes[at + step]
    else:
        out = np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for step in range(width - 1):
            there = step < counts[short]
            whole = np.where(there, whole * np.uint64(MULTIPLIER) + hashes[np.minimum(first[short] + step, len(hashes) - 1)], whole)
        out, text = np.concatenate((out, whole)), np.concatenate((text, short))
    return mix(out), text
