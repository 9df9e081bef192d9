"""Groups of documents whose word shingles overlap, found without comparing all pairs.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact:

1. Documents with equal sets are one class; one document stands for each.
2. If two sets are similar enough, the first few of their shingles, in any
   fixed order, share one.  The order puts common shingles last, so passages
   that many documents quote bring few documents together.
3. Documents that share such a shingle form a tile, sorted by set size; of shingles
   that bring the same documents together, one is kept.  Inside
   a tile, only neighbours of compatible size are compared, first by hashed
   bitmaps: the bits in which they differ bound the overlap from above.
4. Pairs that pass are compared again by bitmaps as wide as their sets need, and
   only what passes that too is checked on the sorted shingle arrays.  So the
   arrays, the largest data here, move for few pairs that are no links.

Large groups of near copies would make many pairs.  So the first rounds emit only
a spanning tree of what looks linked in a tile and merge what proves to be; a tile
whose documents are all connected needs no further comparison.  The last round
compares every remaining pair.  Large tiles are split into blocks for several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.shingles import mixed, shingle_sets, small_batches
from candlewick.llm.tables import written

# Bits of a document's bitmap signature.
BITMAP_BITS = 2048
# Bits for each shingle, at least, in the bitmaps of candidates.
WIDE_BITS = 4
# Common shingles are remembered by their top bits, in a table of fixed size.
COMMON_BITS = 22
# A shingle counts as common when one in this many documents of a partition has it.
COMMON_SHARE = 500
# Shingles among which common ones are looked for at once.
COUNTED_TOGETHER = 2_000_000
# Hashes of document ids that mark whose text is read again.
SLOTS = 1 << 20
# Rows of a tile that one block holds on average.
BLOCK_ROWS = 4096
# In smaller tiles, trees save nothing over pairs.
TREE_ROWS = 8


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """A fixed-size table that marks the hash ranges of common shingles.

    It only sets the order of shingles, which is valid whatever it holds.
    """
    def common(tokens: np.ndarray, sets: int) -> pa.RecordBatch:
        tokens.sort()
        least = max(8, sets // COMMON_SHARE)
        often = tokens[least - 1:][tokens[least - 1:] == tokens[:max(0, len(tokens) - least + 1)]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.unique(often >> np.uint64(64 - COMMON_BITS)).astype(np.int32))], ["range"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(COUNTED_TOGETHER, np.uint64)
        size = sets = 0
        for batch in small_batches(batches):
            for found in shingle_sets(batch.column(0), width):
                if size + len(found) > len(held):
                    yield common(held[:size], sets)
                    size = sets = 0
                # Shingles of one set differ, so a larger set alone shows nothing common.
                found = found[:len(held)]
                held[size:size + len(found)] = found
                size += len(found)
                sets += len(found) > 0
        yield common(held[:size], sets)

    marked = np.zeros(1 << COMMON_BITS, bool)
    ranges = docs.select("text").mapInArrow(count, "range int").distinct().toArrow()
    marked[ranges.column("range").to_numpy()] = True
    return np.packbits(marked)


def _signatures(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Set size, set key, bitmap and leading shingles of every document."""
    schema = "doc_id long, n_shingles long, key binary, bits binary, lead array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(common).view(bool)
        for batch in small_batches(batches):
            sizes, keys, bitmaps, leads = [], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                n = len(found)
                sizes.append(n)
                keys.append(np.array([n, found.sum(), mixed(found).sum()], np.uint64).tobytes())
                bits = np.zeros(BITMAP_BITS, bool)
                bits[found % np.uint64(BITMAP_BITS)] = True
                bitmaps.append(np.packbits(bits).tobytes())
                count = n - -(-percent * n // 100) + 1 if n else 0
                late = marked[found >> np.uint64(64 - COMMON_BITS)]
                lead = found[~late][:count]
                if len(lead) < count:
                    lead = np.r_[lead, found[late][:count - len(lead)]]
                leads.append(lead.view(np.int64))
            ends = np.cumsum([0] + [len(x) for x in leads], dtype=np.int32)
            flat = np.concatenate(leads) if leads else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bitmaps, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "key", "bits", "lead"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _distinct_tiles(rows: DataFrame) -> DataFrame:
    """One shingle for each set of two or more documents that share one.

    The shingles of a shared passage bring the same documents together, so one of
    them is enough.  Equal sets have the same size, smallest document and 64-bit
    combined hash of all documents.
    """
    members = rows.groupBy("token").agg(
        F.count("*").alias("c"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("all"))
    return members.where("c > 1").groupBy("c", "first", "all").agg(F.min("token").alias("token")).select("token")


def _blocks(tiles: DataFrame, trees: bool) -> DataFrame:
    """Tiles with documents that are not yet connected, in blocks of bounded size.

    A large tile is dealt into parts.  For trees each part is a block; otherwise
    each two parts meet in one, so that every pair of the tile does.
    """
    mixed_tiles = (tiles.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y"),
                                              F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
                   .where("x < y").select("token", "parts"))
    rows = tiles.join(mixed_tiles, "token").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    other = F.col("part") if trees else F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.select("*", other.alias("other"))
    return rows.select(F.xxhash64("token", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                       "id", "label", "part", (F.col("part") != F.col("other")).alias("crossed"))


def _overlap_allows(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets can be similar enough, by the bits in which their bitmaps differ; never refuses a link."""
    differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    total = n_a + n_b
    overlap = (total - differ) // 2
    return 100 * overlap >= percent * (total - overlap)


def _spanning_tree(bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[list[int], list[int]]:
    """Edges that connect all labels, each along the most similar pair, as Prim's algorithm finds them.

    A document that links with any other of the block so meets its likeliest partner.
    The caller's test of the pairs follows, so a wrong guess costs time, not links.
    """
    groups = np.unique(labels, return_inverse=True)[1]
    order = np.argsort(groups, kind="stable")
    bounds = np.searchsorted(groups[order], np.arange(groups.max() + 2))
    # Bits that common shingles set hide a part of the differences; full bitmaps say nothing.
    seen = np.where(sizes < BITMAP_BITS, np.exp(-sizes / BITMAP_BITS), 1.0)
    rest = np.arange(len(bits))
    nearest = np.full(len(bits), -1)
    distance = np.full(len(bits), np.inf)
    starts, ends = [], []
    while len(rest):
        end = int(rest[np.argmin(distance[rest])])
        if nearest[end] >= 0:
            starts.append(int(nearest[end]))
            ends.append(end)
        rest = rest[groups[rest] != groups[end]]
        for row in order[bounds[groups[end]]:bounds[groups[end] + 1]].tolist() if len(rest) else ():
            differ = np.bitwise_count(bits[rest] ^ bits[row]).sum(axis=1, dtype=np.int64) / seen[row]
            apart = differ / (sizes[rest] + sizes[row])
            closer = apart < distance[rest]
            distance[rest[closer]] = apart[closer]
            nearest[rest[closer]] = row
    return starts, ends


def _candidates(blocks: DataFrame, percent: int, trees: bool) -> DataFrame:
    """Pairs of a block whose bitmaps allow a link and that are not yet connected.

    ``trees``: of large blocks, only a spanning tree of the likeliest links.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = rows.column("block").to_numpy()
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from matches(rows.slice(0, done))
            rest = rows.slice(done)
        if rest is not None:
            yield from matches(rest)

    def matches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows < 2:
            return
        rows = rows.combine_chunks()
        keys, ids, sizes, labels, parts = (rows.column(c).to_numpy() for c in ("block", "id", "n", "label", "part"))
        crossed = rows.column("crossed").to_numpy()
        bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)

        def passing(x: np.ndarray, y: np.ndarray) -> Iterator[pa.RecordBatch]:
            small, large = np.minimum(sizes[x], sizes[y]), np.maximum(sizes[x], sizes[y])
            keep = (labels[x] != labels[y]) & (100 * small >= percent * large) & (~crossed[x] | (parts[x] != parts[y]))
            x, y = x[keep], y[keep]
            for k in range(0, len(x), 1 << 16):
                a, b = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
                good = _overlap_allows(bits[a], bits[b], sizes[a], sizes[b], percent)
                low, high = np.minimum(ids[a], ids[b])[good], np.maximum(ids[a], ids[b])[good]
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])

        active = np.arange(len(ids))
        if trees:
            first, last = np.searchsorted(keys, keys), np.searchsorted(keys, keys, "right")
            large = last - first > TREE_ROWS
            for k in np.unique(first[large]).tolist():
                block = slice(k, int(last[k]))
                x, y = _spanning_tree(bits[block], sizes[block], labels[block])
                yield from passing(np.array(x, np.int64) + k, np.array(y, np.int64) + k)
            active = active[~large]
        # Rows of a block are sorted by size: compare each with the next, the one after, and so on.
        step = 1
        while len(active):
            active = active[active + step < len(ids)]
            other = active + step
            near = (keys[active] == keys[other]) & (100 * sizes[active] >= percent * sizes[other])
            active = active[near]
            yield from passing(active, active + step)
            step += 1

    rows = blocks.repartition("block").sortWithinPartitions("block", "n")
    return rows.mapInArrow(compare, "a long, b long").distinct()


def _wide_bitmap(found: np.ndarray) -> bytes:
    """A bitmap with room for the whole set; its size is a power of two."""
    size = max(64, 1 << (WIDE_BITS * len(found) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[found % np.uint64(size)] = True
    return np.packbits(bits).tobytes()


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose wide bitmaps allow a link."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n_a, a, n_b, b in zip(*(batch.column(c).to_pylist() for c in ("n_a", "wide_a", "n_b", "wide_b"))):
                one, two = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
                # Folding a bitmap gives the one that the same set has at a smaller size.
                two = np.bitwise_or.reduce(two.reshape(-1, len(one)), axis=0)
                overlap = (n_a + n_b - int(np.bitwise_count(one ^ two).sum(dtype=np.int64))) // 2
                keep.append(100 * overlap >= percent * (n_a + n_b - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for end in ("a", "b"):
        wide = sets.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("wide").alias(f"wide_{end}"))
        pairs = pairs.join(wide, end)
    return pairs.mapInArrow(compare, "a long, b long")


def _sets(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Shingle arrays and wide bitmaps of the documents in ``pairs``, and perhaps of a few others.

    A table of at most ``SLOTS`` hashes of their ids is broadcast, so that most texts
    of other documents are dropped where they are read.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("int").alias("slot")
    slots = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [x.view(np.int64) for x in shingle_sets(batch.column("text"), width)]
            ends = np.cumsum([0] + [len(x) for x in found], dtype=np.int32)
            flat = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(x) for x in found], pa.int32()),
                 pa.array([_wide_bitmap(x.view(np.uint64)) for x in found], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["id", "n", "wide", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").select("*", slot)
    rows = rows.join(F.broadcast(slots), "slot", "left_semi").select("id", "text")
    return written(rows.mapInArrow(sets, "id long, n int, wide binary, shingles array<long>"), "sets")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar shingle sets.

    ``docs`` needs ``doc_id`` (an integer key) and ``text``; other columns are
    ignored.  Two documents link when ``100 * common >= percent * all`` of their
    distinct shingles of ``width`` words (see :mod:`candlewick.llm.shingles`).

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable by links, itself included) and
    ``class_id`` (the smallest with an equal shingle set).  A null or blank text
    has no shingles and links with nothing.  Rows without a ``doc_id`` are left
    out; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = written(_signatures(docs, width, percent, _common_shingles(docs, width)), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("class_id"))
    named = written(signed.select("doc_id", "n_shingles", "key").join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")

    chosen = named.where("doc_id = class_id").select("doc_id")
    rows = signed.join(chosen, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), F.explode("lead").alias("token"))
    shared = _distinct_tiles(rows)
    place = F.row_number().over(Window.partitionBy("id").orderBy("token"))
    rows = written(rows.join(shared, "token", "left_semi").withColumn("place", place), "tiles")
    sizes_and_bits = signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits")

    links = None
    labels = None
    # First trees in the tiles of one shingle of each document, then trees in all tiles, then all pairs.
    for here, trees in ((rows.where("place = 1"), True), (rows, True), (rows, False)):
        tiles = here.withColumn("label", F.col("id"))
        if labels is not None:
            tiles = here.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id"))
        blocks = _blocks(tiles.select("token", "id", "label"), trees)
        pairs = written(_candidates(blocks.join(sizes_and_bits, "id"), percent, trees), "pairs")
        if pairs.isEmpty():
            continue
        sets = _sets(docs, pairs, width)
        a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set"))
        b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set"))
        common = F.size(F.array_intersect("left_set", "right_set"))
        likely = written(_likely(pairs, sets, percent), "likely-pairs")
        # Only arrays that are compared move.
        a, b = (frame.join(likely.select(end).distinct(), end, "left_semi") for frame, end in ((a, "a"), (b, "b")))
        found = (likely.join(a, "a").join(b, "b").withColumn("common", common)
                 .where(100 * F.col("common") >= percent * (F.size("left_set") + F.size("right_set") - F.col("common")))
                 .select("a", "b"))
        found = written(found, "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        labels = written(connected_components(links), "labels")

    if labels is None:
        return named.select("doc_id", "n_shingles", F.col("class_id").alias("component_id"), "class_id")
    return named.join(labels.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"), "class_id")
