"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents.parquet`` in a folder and applies the
stages in order.  Each stage's result is written as Parquet in the shared working
folder and read back as the next one's documents, so a lost executor costs at most
one stage.  All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.expressions import WORD
from candlewick.llm.lines import drop_repeated_lines
from candlewick.llm.mixing import mix_sources
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import judge_quality
from candlewick.llm.queries import source_weights
from candlewick.llm.similarity import similar_documents
from candlewick.llm.tables import written
from candlewick.llm.tokens import tokenizer_path


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with ``n_chars`` following the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that are mostly such lines."""
    # A list of one verdict, or of none for a rejected document: so each text is judged once, not once per use.
    kept = F.filter(F.array("__quality"), lambda verdict: verdict["kept"])
    judged = judge_quality(docs, "__quality").select(*docs.columns, F.explode(kept).alias("__verdict"))
    return _with_text(judged.withColumn("text", F.col("__verdict.cleaned")), docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete long line runs seen earlier, and documents of which no word is left."""
    left = drop_repeated_lines(docs, removed="__removed")
    return _with_text(left.where(F.col("text").rlike(WORD)), docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = similar_documents(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    uses = mix_sources(docs, F.array("source"), source_weights).where("uses > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))).alias("__use"))
    return docs.join(uses, "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0)


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
