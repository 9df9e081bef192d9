"""Hashed words and word shingles of many texts at once, computed with numpy.

A word is a run of bytes other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return); ``A-Z`` count as ``a-z``.  Words and
shingles are 64-bit hashes: two different shingles are taken for one with a
chance of about one in 10^19 for each pair that is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18
# Rows of a batch that are worked on together; what is computed for a text can be larger than the text.
ROWS_TOGETHER = 500


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Hashes of arbitrary byte spans of one buffer from running polynomial sums."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        cls = SpanHasher
        if len(cls._up) <= len(data):
            size = 1 << len(data).bit_length()
            cls._up, cls._down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)], dtype=np.uint64)
                                  for b in (BASE, INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * cls._up[:len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * SpanHasher._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes that start at each position."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + count] - self.sums[:count]) * SpanHasher._down[:count])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array (null: empty) and the offsets of its rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows ``[first, last)`` of at most ``most`` bytes, or a single row."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_TOGETHER) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or a null, has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        rows = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        part = np.where((part >= 65) & (part <= 90), part | 32, part)
        word = (part != 32) & ((part < 9) | (part > 13))
        cut = np.zeros(len(part) + 1, bool)
        cut[rows] = True
        starts = np.flatnonzero(word & (cut[:-1] | ~np.r_[False, word[:-1]]))
        ends = np.flatnonzero(word & (cut[1:] | ~np.r_[word[1:], False])) + 1
        words = SpanHasher(part).spans(starts, ends)
        bounds = np.searchsorted(starts, rows)
        runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
        for k in range(width):
            runs = mixed(runs * np.uint64(BASE) + words[k:len(runs) + k])
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= width:
                found = np.sort(runs[begin:end - width + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            else:
                total = np.full(min(1, end - begin), end - begin, np.uint64)
                for k in range(begin, end):
                    total = mixed(total * np.uint64(BASE) + words[k])
                yield total
