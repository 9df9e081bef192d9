"""Named queries over a folder of corpus tables.

Each takes a session and the folder that holds ``documents.parquet`` and
``embeddings.parquet``, applies one operator to the whole table and returns its
result, one row per document or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.lines import drop_repeated_lines
from candlewick.llm.mixing import mix_sources
from candlewick.llm.neighbours import nearest_vectors
from candlewick.llm.packing import pack_documents
from candlewick.llm.personal import find_personal_data
from candlewick.llm.quality import judge_quality
from candlewick.llm.repeats import drop_repeated_bytes
from candlewick.llm.secrets import Ledger
from candlewick.llm.similarity import similar_documents
from candlewick.llm.token_files import token_index, write_token_files
from candlewick.llm.tokens import tokenizer_path
from candlewick.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of their spans, and all spans."""
    ledger = Ledger(spark, new_work_dir(spark, "secret-ledger"))
    found = ledger.scan(_documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("findings", lambda x: x["base"])), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_personal_data(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["basic"] & (x["kind"] == kind))).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(joined(F.filter("spans", lambda x: x["basic"])), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_documents(_documents(spark, folder), width=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of their ids."""
    packed = pack_documents(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0)
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_weights(names: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating over the sources in their order."""
    return [(3.0, 1.0, 2.0)[k % 3] for k in range(len(names))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    mix = mix_sources(_documents(spark, folder), F.array("source"), source_weights, share=1.5, most_uses=2)
    return mix.select("doc_id", "size", F.col("sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"),
                      (F.col("uses") * F.col("size")).cast("long").alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs of 50 or more words that occur earlier."""
    return drop_repeated_lines(_documents(spark, folder)).select("doc_id", "n_removed_lines", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    judged = judge_quality(_documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list, from those files, where each document lies."""
    path = new_work_dir(spark, "token-files")
    write_token_files(_documents(spark, folder), tokenizer_path("word_bpe_49k.json"), path, end_id=1)
    return token_index(spark, path)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda vec_id: vec_id % 20 == 0, count=20)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice."""
    return drop_repeated_bytes(_documents(spark, folder), length=400).drop("kept")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most, and digests of all runs and of the collapsed text.

    ``found`` is a result of :func:`candlewick.llm.runs.collapse_runs`.
    """
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    top = F.reduce("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return (found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
