"""Stretches of text that repeat with a period, such as a phrase said ten times in a row.

A run is a stretch of words in which every word equals the one a fixed period
later and which no neighbouring word extends.  Every run holds a Lyndon word (one
smaller than all its proper suffixes) as long as its period that is also the
longest Lyndon word at its place, under the order of the words or under the
reverse order.  The first phase of Baier's suffix sorter groups suffixes by just
those longest Lyndon words, so it yields their lengths under both orders without
sorting suffixes.  Each is then extended to both sides as far as words one period
apart agree.

Few words can lie in a run that repeats three times or more: all of its words lie
in windows that occur again in the document.  Only stretches of such windows go
through the sorter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text that are searched in one go; a longer document goes alone.
BYTES_AT_ONCE = 4 << 20
SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of a sequence of integers.

    Suffixes are grouped by first letter.  Groups are taken from the highest down:
    every suffix of a group is appended to the nearest suffix before it that lies in
    a lower group, whose own group is split by how many it received.
    """
    count = len(letters)
    order = np.argsort(letters, kind="stable")
    first = np.searchsorted(letters[order], letters[order])
    suffixes, place = order.tolist(), np.empty(count, np.int64)
    place[order] = np.arange(count)
    place = place.tolist()
    group = np.empty(count, np.int64)
    group[order] = first
    group = group.tolist()
    size = np.bincount(first, minlength=count).tolist()
    length = [1] * count
    before = [-1] * count
    result = np.empty(count, np.int64)
    end = count
    while end:
        start = group[suffixes[end - 1]]
        members = sorted(suffixes[start:end])
        result[members] = length[start]
        received: Counter = Counter()
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                received[j] += 1
        by_number: dict[int, list[int]] = {}
        for j, number in received.items():
            by_number.setdefault(number, []).append(j)
        for number in sorted(by_number, reverse=True):
            moved: dict[int, list[int]] = {}
            for j in by_number[number]:
                home = group[j]
                size[home] -= 1
                last, at = home + size[home], place[j]
                other = suffixes[last]
                suffixes[at], suffixes[last] = other, j
                place[other], place[j] = at, last
                moved.setdefault(home, []).append(j)
            for home, those in moved.items():
                new = home + size[home]
                length[new] = length[home] + number * length[start]
                size[new] = len(those)
                for j in those:
                    group[j] = new
        end = start
    return result


class _Extensions:
    """How far a sequence agrees with itself from two places on, forwards and backwards."""

    def __init__(self, letters: np.ndarray, longest: int) -> None:
        names = np.unique(letters, return_inverse=True)[1].astype(np.int64)
        self.count, self.levels = len(letters), [names.astype(np.int32)]
        while 2 << (len(self.levels) - 1) <= longest:
            half = 1 << (len(self.levels) - 1)
            pairs = names[:-half] * (int(names.max()) + 1) + names[half:]
            names = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
            self.levels.append(names.astype(np.int32))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters from places ``a`` and ``b`` on, where ``a`` < ``b``."""
        far = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names = self.levels[level]
            inside = np.flatnonzero(b + far < len(names))
            inside = inside[names[a[inside] + far[inside]] == names[b[inside] + far[inside]]]
            far[inside] += 1 << level
        return far

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters that end just before places ``a`` and ``b``, where ``a`` < ``b``."""
        far = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, width = self.levels[level], 1 << level
            inside = np.flatnonzero(a - far >= width)
            inside = inside[names[a[inside] - far[inside] - width] == names[b[inside] - far[inside] - width]]
            far[inside] += width
        return far


def find_runs(letters: np.ndarray, longest: int, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all long runs, by start and then period.

    ``longest`` bounds the length of a stretch without a letter that occurs only once.
    """
    if not len(letters):
        return np.empty((0, 3), np.int64)
    agree = _Extensions(letters, longest)
    found = []
    for ordered in (letters, letters.max() - letters):
        period = lyndon_lengths(ordered)
        at = np.flatnonzero(np.arange(len(letters)) + period < len(letters))
        period = period[at]
        left = agree.backwards(at, at + period)
        length = left + period + agree.forwards(at, at + period)
        long = length >= np.maximum(least_words, max(least_repeats, 2) * period)
        found.append(np.stack([at - left, length, period], axis=1)[long])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _repeated_stretches(ids: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by windows that their document holds twice."""
    count = len(ids) - width + 1
    if count < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    reach = 1
    while 2 * reach <= width:
        mixed = mixed[:-reach] * np.uint64(0xBF58476D1CE4E5B9) + (mixed[reach:] ^ (mixed[reach:] >> np.uint64(31)))
        reach *= 2
    window = mixed[:count] * np.uint64(0x94D049BB133111EB) + mixed[width - reach:width - reach + count]
    window += owner[:count].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(owner[:count] == owner[width - 1:])
    at = at[np.argsort(window[at], kind="stable")]
    equal = window[at[1:]] == window[at[:-1]]
    again = np.r_[equal, False] | np.r_[False, equal] if len(at) else np.empty(0, bool)
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[at[again]] += 1
    edges[at[again] + width] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    new = np.r_[True, owner[1:] != owner[:-1]]
    starts = np.flatnonzero(covered & (new | ~np.r_[False, covered[:-1]]))
    ends = np.flatnonzero(covered & np.r_[new[1:] | ~covered[1:], True]) + 1
    return starts, ends


def runs_of_texts(texts: list[list[bytes]], least_words: int, least_repeats: int) -> list[np.ndarray]:
    """The runs (start, length, period) of each list of words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    number = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    ids = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts, ends = _repeated_stretches(ids, owner, least_words - least_words // max(least_repeats, 2))
    result = [np.empty((0, 3), np.int64)] * len(texts)
    if not len(starts):
        return result
    # The stretches in one sequence, each followed by a letter of its own that no run can hold.
    lengths = ends - starts
    offsets = np.cumsum(lengths + 1) - lengths - 1
    letters = np.empty(int(lengths.sum()) + len(starts), np.int64)
    letters[offsets + lengths] = len(number) + np.arange(len(starts))
    inside = np.repeat(starts - offsets, lengths)
    at = np.arange(len(inside)) + np.repeat(np.arange(len(starts)), lengths)
    letters[at] = ids[at + inside]
    runs = find_runs(letters, int(lengths.max()), least_words, least_repeats)
    if len(runs):
        stretch = np.searchsorted(offsets, runs[:, 0], side="right") - 1
        runs[:, 0] += starts[stretch] - offsets[stretch]
        docs = owner[runs[:, 0]]
        runs[:, 0] -= (np.cumsum(sizes) - sizes)[docs]
        found, firsts = np.unique(docs, return_index=True)
        for doc, rows in zip(found.tolist(), np.split(runs, firsts[1:])):
            result[doc] = rows
    return result


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for those that a run holds after its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``BYTES_AT_ONCE`` bytes each."""
    upto = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + BYTES_AT_ONCE)))
        yield first, last
        first = last


def collapse_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """The periodic runs of every document, and its text with each run said once.

    A run counts if it has at least ``least_words`` words and ``least_repeats``
    (two or more) periods.  Returns a row per row of ``docs``: ``doc_id``; ``runs``
    with ``start`` (a word number from 0), ``length`` and ``period`` in words, by
    start and then period; and ``collapsed``, the words that no run repeats, joined by
    single spaces.  Null and empty texts have no runs and an empty ``collapsed``.
    Other columns of ``docs`` are not used.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
        for batch in batches:
            for first, last in _parts(batch.column(1)):
                part = batch.slice(first, last - first)
                # Bytes split at the six ASCII blanks only.
                texts = [(x or b"").split() for x in part.column(1).cast(pa.binary()).to_pylist()]
                runs = runs_of_texts(texts, least_words, least_repeats)
                rows = np.concatenate(runs)
                structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=[pa.field(*f) for f in fields])
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                collapsed = pa.array([_without_repeats(w, r) for w, r in zip(texts, runs)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), structs), collapsed],
                    ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(search, SCHEMA)
