"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two places is removed at both.
Comparing all suffixes of a corpus is too much, so the sort works on anchors:
positions chosen by the content around them, such that equal strings have equal
anchors.  Only anchors whose surroundings occur twice are kept.

Their suffixes are sorted by a distributed merge sort.  Each task sorts its own
suffixes into runs, one for each range of first bytes, and sends a run front-coded:
of each suffix only what differs from the one before.  The receiving task merges
the runs with a loser tree, which remembers how long a prefix each suffix shares with
the last one sent out and never compares those bytes again.  The merged order comes
with the longest common prefixes, from which follows which strings repeat.
"""

from __future__ import annotations

import bisect
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.shingles import SpanHasher, text_bytes
from candlewick.llm.tables import written

# An anchor is where the hash of this many bytes is smallest among all in a string.
GRAM = 100
# The longest strings whose surroundings fit into the two-byte lengths of a run.
MOST_BYTES = 30_000
# Positions that fit into the low bits of a hash; longer texts are taken in parts.
PLACES = 1 << 22
# Suffixes that a task sorts at once, and that one range of the merge holds on average.
RUN_SUFFIXES = 40_000


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every string of ``length`` bytes: where the hash of ``GRAM`` bytes is smallest.

    Returns for each anchor its position, the hash, and the first and last start of
    the strings that it stands for.  Of equal hashes the first counts, so the choice
    depends on the string alone.
    """
    width = length - GRAM + 1
    parts = []
    for begin in range(0, len(data) - length + 1, PLACES // 2):
        # The low bits of a hash make room for its place, so the smallest value tells both.
        grams = SpanHasher(data[begin:begin + PLACES // 2 + length - 1]).windows(GRAM)
        keys = (grams & np.uint64(-PLACES % (1 << 64))) | np.arange(len(grams), dtype=np.uint64)
        blocks = -(-len(keys) // width)
        table = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
        table[:len(keys)] = keys
        table = table.reshape(blocks, width)
        upto = np.minimum.accumulate(table, axis=1).ravel()
        onward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keys) - width + 1
        low = np.minimum(onward[:count], upto[width - 1:width - 1 + count])
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        place = (low[first] & np.uint64(PLACES - 1)).astype(np.int64)
        last = np.r_[first[1:], count] - 1
        parts.append((place + begin, grams[place], first + begin, last + begin))
    if not parts:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return tuple(np.concatenate(x) for x in zip(*parts))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    most = min(len(a), len(b))
    step = 16
    while known < most:
        if a[known:known + step] == b[known:known + step]:
            known += step
            step *= 2
        elif step == 1:
            return known
        else:
            step = max(1, step // 4)
    return most


def front_code(suffixes: list[tuple[bytes, bytes]]) -> bytes:
    """Sorted (suffix, payload) pairs as one string; a suffix leaves out what it shares with the last."""
    parts, last = [], b""
    for suffix, payload in suffixes:
        shared = common_prefix(last, suffix)
        parts += [struct.pack("<HHH", shared, len(suffix) - shared, len(payload)), suffix[shared:], payload]
        last = suffix
    return b"".join(parts)


def decode_run(run: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """The suffixes of a front-coded run, each with its common prefix with the one before."""
    place, last = 0, b""
    while place < len(run):
        shared, rest, extra = struct.unpack_from("<HHH", run, place)
        place += 6
        last = last[:shared] + run[place:place + rest]
        yield shared, last, run[place + rest:place + rest + extra]
        place += rest + extra


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """All suffixes of the runs in order, each with its common prefix with the one before.

    A loser tree: each inner node keeps the loser of its match and the prefix it
    shares with the winner.  Between two suffixes, the one that shares more with
    the last output is the smaller; only equal prefixes are compared, from there on.
    """
    sources = [decode_run(run) for run in runs]
    size = 1 << max(0, len(sources) - 1).bit_length()
    end = (-1, None, b"")
    heads = [next(s, end) for s in sources] + [end] * (size - len(sources))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes the one shared with the winner."""
        (shared_a, x, _), (shared_b, y, _) = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared_a != shared_b:
            return (a, b) if shared_a > shared_b else (b, a)
        both = common_prefix(x, y, shared_a)
        win, lose = (a, b) if x[both:both + 1] <= y[both:both + 1] else (b, a)
        heads[lose] = (both, *heads[lose][1:])
        return win, lose

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if size > 1 else 0
    while heads[top][1] is not None:
        yield heads[top]
        heads[top] = next(sources[top], end)
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_spans(order: list[tuple[int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """For sorted suffixes of one anchor, the repeated strings around them.

    ``order`` holds for each suffix its common prefix with the one before and the
    bytes before the anchor, reversed.  Yields (suffix, back, ahead): the bytes from
    ``back`` before the anchor to ``ahead`` after it occur at another one too, and
    are at least ``length`` long.  Together they cover all that repeat.

    Suffixes are joined from the longest common prefix down.  Each group keeps its
    members sorted by the bytes before them, so that a member joining from the
    smaller group finds its best partner next to its own place.
    """
    before = [x[1] for x in order]
    group = list(range(len(order)))
    members: list[list[tuple[bytes, int]]] = [[(x, k)] for k, x in enumerate(before)]

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    for k in sorted(range(1, len(order)), key=lambda k: -order[k][0]):
        ahead = order[k][0]
        a, b = root(k - 1), root(k)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        for entry in members[b]:
            at = bisect.bisect_left(members[a], entry)
            for other in members[a][max(0, at - 1):at + 1]:
                back = common_prefix(entry[0], other[0])
                if back + ahead >= length:
                    yield entry[1], back, ahead
                    yield other[1], back, ahead
        for entry in members[b]:
            bisect.insort(members[a], entry)
        members[b] = []
        group[b] = a


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids, found = batch.column(0).to_numpy(), []
            rows = np.flatnonzero(np.diff(offsets) >= length)
            for row in rows.tolist():
                found.append(anchors(data[offsets[row]:offsets[row + 1]], length))
            if found:
                place, gram, first, last = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[rows], [len(x[0]) for x in found])), pa.array(gram.view(np.int64)),
                     pa.array(place), pa.array(first), pa.array(last)], ["doc_id", "gram", "place", "first", "last"])

    return docs.mapInArrow(find, "doc_id long, gram long, place long, first long, last long")


def _sorted_runs(docs: DataFrame, length: int, ranges: int) -> DataFrame:
    """Front-coded runs of the suffixes at the anchors of each document, by range of gram hashes."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, bytes]] = []

        def runs() -> pa.RecordBatch:
            # Anchors with equal surroundings repeat each other as far as these go: one is enough for the merge.
            first: dict[tuple[bytes, bytes], bytes] = {}
            settled: dict[bytes, int] = {}
            for suffix, payload in held:
                other = first.setdefault((suffix, payload[16:]), payload)
                if other is not payload:
                    settled[payload] = settled[other] = len(suffix) - 8
            held.clear()
            parts: dict[int, list] = {}
            for (suffix, _), payload in sorted(first.items()):
                parts.setdefault(int.from_bytes(suffix[:8], "big") * ranges >> 64, []).append((suffix, payload))
            rows = [(key, front_code(x)) for key, x in parts.items()]
            if settled:
                spans = [(*struct.unpack_from("<qq", x), len(x) - 16, ahead) for x, ahead in settled.items()]
                spans = np.array([(doc, place - back, place + ahead) for doc, place, back, ahead in spans], np.int64)
                # Finished spans pass through the merge under negative numbers, spread over its tasks.
                rows.append((-1 - int(spans[0, 0]) % ranges, spans.tobytes()))
            keys, values = zip(*rows) if rows else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.binary())], ["range", "run"])

        for batch in batches:
            for doc, text, spots in zip(*(batch.column(k) for k in range(3))):
                text = text.as_py().encode()
                for spot in spots.as_py():
                    place = spot["place"]
                    # Led by the hash of its first bytes, so that ranges are even and equal beginnings meet.
                    suffix = struct.pack(">q", spot["gram"]) + text[place:spot["last"] + length]
                    held.append((suffix, struct.pack("<qq", doc.as_py(), place) + text[spot["first"]:place][::-1]))
                    if len(held) == RUN_SUFFIXES:
                        yield runs()
        yield runs()

    return docs.select("doc_id", "text", "spots").mapInArrow(sort, "range long, run binary")


def _merged_spans(runs: DataFrame, length: int, ranges: int) -> DataFrame:
    """Merge the runs of each range and find the repeated bytes around every anchor."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            for key, run in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key < 0:
                    found = np.frombuffer(run.as_py(), np.int64).reshape(-1, 3)
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in range(3)], ["doc_id", "start", "end"])
                    continue
                if key != current and held:
                    yield from spans(held)
                    held = []
                current = key
                held.append(run.as_py())
        if held:
            yield from spans(held)

    def spans(held: list[bytes]) -> Iterator[pa.RecordBatch]:
        order: list[tuple[int, bytes]] = []
        owners: list[tuple[int, int]] = []
        found: dict[tuple[int, int], list[int]] = {}

        def close() -> None:
            for k, back, ahead in repeated_spans(order, length) if len(order) > 1 else ():
                # All spans of an anchor contain it, so the outermost ends cover them.
                most = found.setdefault(owners[k], [0, 0])
                most[0], most[1] = max(most[0], back), max(most[1], ahead)
            order.clear()
            owners.clear()

        for shared, _, payload in merge_runs(held):
            if shared < 8:
                close()
            order.append((shared - 8, payload[16:]))
            owners.append(struct.unpack_from("<qq", payload))
        close()
        rows = [(doc, place - back, place + ahead) for (doc, place), (back, ahead) in found.items()]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

    # A fixed number of partitions: runs are small until they are decoded, so they must not be joined by size.
    rows = runs.repartition(ranges, "range").sortWithinPartitions("range")
    return rows.mapInArrow(merge, "doc_id long, start long, end long")


def drop_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes found at another place too.

    ``docs`` has ``doc_id`` (a unique integer) and ``text``, taken as UTF-8 bytes
    (null: empty); other columns are ignored.  Strings never cross documents; they
    may overlap and lie in the same document, and are judged on the input.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept`` (the remaining bytes, end to end) and ``kept_sha256``.
    Rows without a ``doc_id`` are left out.  ``length`` lies between 100 and 30,000.
    """
    if not GRAM <= length <= MOST_BYTES:
        raise ValueError(f"length must lie between {GRAM} and {MOST_BYTES}: {length}")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    # A document with an exact copy is removed whole; one of the copies stands for all in the sort.
    named = written(docs.select("doc_id", F.sha2("text", 256).alias("sha")), "digests")
    same = named.groupBy("sha").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    named = written(named.join(same, "sha").select("doc_id", "first_id", (F.col("copies") > 1).alias("copied")), "copies")

    spots = written(_anchor_table(docs, length), "anchors")
    spots = spots.join(named.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    often = spots.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    spots = written(spots.join(often, "gram", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "gram", "first", "last")).alias("spots")), "repeated-anchors")
    count = spots.agg(F.sum(F.size("spots"))).first()[0] or 0
    ranges = max(16, count // RUN_SUFFIXES)
    spans = written(_merged_spans(_sorted_runs(docs.join(spots, "doc_id"), length, ranges), length, ranges), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, copied, found in zip(*(batch.column(k) for k in range(4))):
                text = text.as_py().encode()
                found = [(0, len(text))] if copied.as_py() and len(text) >= length else found.as_py() or []
                kept, upto, removed = [], -1, 0
                for start, end in (x if isinstance(x, tuple) else (x["start"], x["end"]) for x in found):
                    if start > upto:
                        kept.append(text[max(upto, 0):start])
                        removed += 1
                    upto = max(upto, end)
                kept = b"".join([*kept, text[max(upto, 0):]])
                rows.append((doc.as_py(), len(text), len(text) - len(kept), removed, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary(), pa.string()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    found = named.join(found, "doc_id", "left").select("doc_id", "copied", "found")
    return docs.join(found, "doc_id").select("doc_id", "text", "copied", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
