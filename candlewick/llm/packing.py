"""Packing of tokenized documents into sequences of fixed length.

Documents are cut into full sequences and a remainder.  The remainders of a few
hundred documents are spread over windows by multiway differencing: partial
partitions are merged so that the fullest window of one meets the emptiest of the
other.  There are as many windows as it takes to hold everything, and they end up
nearly equal; the little that one has above its capacity is cut off and fills
another.

Each task packs the documents that it reads, so nothing is shuffled, and a
repeated task makes the same sequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tokens import text_encoder

# Remainders that are spread together.
GROUP = 1024
# Documents that are encoded in one go.
DOCS_AT_ONCE = 2000
SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def _items(node: tuple) -> list[int]:
    """The items of a window, kept as a tree of merged windows."""
    found, stack = [], [node]
    while stack:
        node = stack.pop()
        if len(node) == 1:
            found.append(node[0])
        else:
            stack += node
    return found


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over at most ``windows`` lists with nearly equal sums by multiway differencing."""
    # A partial partition: its spread (negative), a number, and its windows that hold items, emptiest first.
    heap = [(-size, k, [(size, k, (k,))]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, k, one), (_, _, two) = heapq.heappop(heap), heapq.heappop(heap)
        if len(one) < len(two):
            one, two = two, one
        # The fullest windows of one meet the emptiest of the other; those without items come first.
        free = min(windows - len(one), len(two))
        merged = two[len(two) - free:]
        for (x, i, a), (y, _, b) in zip(reversed(two[:len(two) - free]), one):
            merged.append((x + y, i, (a, b)))
        merged += one[len(two) - free:]
        merged.sort(key=itemgetter(0))
        least = merged[0][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[-1][0], k, merged))
    return [_items(node) for _, _, node in heap[0][2]] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Place items in windows of ``capacity`` as (item, start, length) pieces.

    The number of windows rises until they can hold everything.  Differencing
    makes them nearly equal; what one still has above the capacity is cut from
    its longest item and fills the room left in others.
    """
    windows = 1
    while windows * capacity < sum(sizes):
        windows += max(1, (sum(sizes) - windows * capacity) // capacity)
    found = [[(k, 0, sizes[k]) for k in items] for items in spread(sizes, windows)]
    found += [[] for _ in range(windows - len(found))]
    room = [capacity - sum(x[2] for x in pieces) for pieces in found]
    free = sorted((k for k, left in enumerate(room) if left > 0), key=room.__getitem__)
    for k, pieces in enumerate(found):
        while room[k] < 0:
            longest = max(range(len(pieces)), key=lambda x: pieces[x][2])
            item, start, length = pieces[longest]
            cut = min(-room[k], room[free[-1]], length)
            pieces[longest] = (item, start, length - cut)
            found[free[-1]].append((item, start + length - cut, cut))
            room[k] += cut
            room[free[-1]] -= cut
            if not room[free[-1]]:
                free.pop()
    return [[x for x in pieces if x[2]] for pieces in found if pieces]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences.

    Needs ``doc_id`` (an integer) and ``text``; a null text is empty, so its
    document is the end id alone.  ``tokenizer`` is the path of a byte-level BPE
    file that every executor can read.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``doc_tokens`` (all ids of the document), ``sequence_id``,
    ``offset`` (ids of the sequence before the piece) and ``ids`` (the piece's
    ids as little-endian unsigned 32-bit integers).  Pieces of a sequence leave
    no gap and hold at most ``capacity`` ids.  Repeated rows are packed as often
    as they occur; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keep_space=True)
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []

        def placed() -> list[tuple]:
            nonlocal sequence
            rows = []
            for window in pack([len(x[3]) // 4 for x in held], capacity):
                offset = 0
                for item, begin, length in window:
                    doc, start, total, ids = held[item]
                    rows.append((doc, start + begin, total, sequence, offset, ids[4 * begin:4 * (begin + length)]))
                    offset += length
                sequence += 1
            held.clear()
            return rows

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()])],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for first in range(0, len(batch), DOCS_AT_ONCE):
                part, rows = batch.slice(first, DOCS_AT_ONCE), []
                ids, bounds = encoder.encode(part.column(1), end_id)
                for doc, begin, end in zip(part.column(0).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    total = end - begin
                    full = total - total % capacity
                    for start in range(0, full, capacity):
                        rows.append((doc, start, total, sequence, 0, ids[begin + start:begin + start + capacity].tobytes()))
                        sequence += 1
                    if full < total:
                        held.append((doc, full, total, ids[begin + full:end].tobytes()))
                    if len(held) == GROUP:
                        rows += placed()
                yield batch_of(rows)
        yield batch_of(placed())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
