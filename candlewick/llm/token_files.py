"""Token ids in ORC files, in document order.

ORC stores integers run-length encoded in stripes, with an index of row groups and
a Bloom filter on the document ids, so a reader can take stripes in parallel and
skip those without the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import written
from candlewick.llm.tokens import text_encoder

# Documents that are encoded in one go.
DOCS_AT_ONCE = 2000
SCHEMA = "doc_id long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1,
                      stripe_bytes: int = 16 << 20) -> None:
    """Encode every text and write ``doc_id`` and ``ids`` as ORC in ascending ``doc_id`` order.

    Files cover ranges of ids, in the order of their names.  Each document ends
    with ``end_id``; a null text has nothing else.  ``tokenizer`` is the path of a
    tokenizer file for which white space has no tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keep_space=False)
        for batch in batches:
            for first in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(first, DOCS_AT_ONCE)
                ids, offsets = encoder.encode(part.column(1), end_id)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(encode, SCHEMA).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", 10000).option("orc.stripe.size", stripe_bytes)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files; filters on ``doc_id`` skip stripes."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of all ids, and a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            offsets = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64()),
                 batch.column(2)], ["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = read_token_files(spark, path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
    rows = written(rows.mapInArrow(summed, "doc_id long, n_tokens long, ids_crc32 long, file string"), "token-index")
    # One row per file, so the running total over files stays small.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"), F.min("doc_id").alias("first"))
    before = files.select("file", (F.sum("ids").over(Window.orderBy("first", "file")) - F.col("ids")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("upto", inside).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
