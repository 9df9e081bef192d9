"""Removal of line runs that occur earlier in the corpus.

The lines of each document form a sequence of line ids.  Prefix doubling names
every run of 1, 2, 4, 8, ... lines: equal runs get the same name, which is the
place of the first one, and a run twice as long is named by the names of its two
halves.  Runs that occur once drop out, so later steps work on few rows.  Two
names then identify a run of any length, and the suffixes that share it form one
common-prefix interval, whose later members are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.expressions import WORD
from candlewick.llm.tables import written


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose keys occur at least twice and name them by the first place."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "line")).alias("name"), F.count("*").alias("n"))
    return rows.join(first.where("n > 1").drop("n"), keys).drop(*keys)


def _line_table(docs: DataFrame) -> DataFrame:
    """Every line with a word: its number among those, its word count and a 128-bit id."""
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(
        F.regexp_count(x, F.lit(WORD)).alias("words"), F.xxhash64(x).alias("h"), F.xxhash64(F.lit(1), x).alias("g")))
    return (docs.select("doc_id", F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("line", "x"))
            .select("doc_id", "line", "x.*"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines of at least ``min_words`` words that occur earlier in the corpus.

    Returns ``doc_id``, ``line`` (number of the first line, from 0, among the
    lines with a word) and ``count``.  Together the runs cover every maximal
    repeated run.  Earlier means a smaller ``doc_id``, or an earlier line of the
    same document.
    """
    active = written(_named(_line_table(docs), ["h", "g"]), "line-names")

    # Neighbouring repeated lines form islands; a repeated run lies within one.
    place = Window.partitionBy("doc_id").orderBy("line")
    island = Window.partitionBy("doc_id", "island")
    rows = active.withColumn("island", F.col("line") - F.row_number().over(place))
    upto = F.sum("words").over(island.orderBy("line"))
    rows = rows.select("doc_id", "island", "line", upto.alias("upto"), (upto - F.col("words")).alias("before"),
                       F.sum("words").over(island).alias("total"), F.min("line").over(island).alias("first"))
    # The shortest run with enough words from each line on, and up to each line.
    reach = F.count("*").over(island.orderBy("before").rangeBetween(Window.unboundedPreceding, min_words - 1))
    back = F.count("*").over(island.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words))
    rows = rows.where(F.col("total") >= min_words).withColumns({"reach": reach, "back": back})
    forward = rows.where(F.col("total") - F.col("before") >= min_words).select(
        "doc_id", "line", (F.col("first") + F.col("reach") - F.col("line")).cast("int").alias("count"))
    backward = rows.where(F.col("upto") >= min_words).select(
        "doc_id", (F.col("first") + F.col("back")).cast("int").alias("line"),
        (F.col("line") - F.col("first") - F.col("back") + 1).cast("int").alias("count"))
    runs = written(forward.unionByName(backward).distinct(), "runs")

    found, length = None, 1
    names = active.select("doc_id", "line", "name")
    # A line has at least one word, so no run here is longer than min_words lines.
    while length <= min_words:
        # A run of count lines is two overlapping runs of the largest power of two within it.
        here = runs.where((F.col("count") >= length) & (F.col("count") < 2 * length))
        head = names.select("doc_id", "line", F.col("name").alias("head"))
        tail = names.select("doc_id", F.col("line").alias("tail_line"), F.col("name").alias("tail"))
        here = (here.join(head, ["doc_id", "line"])
                .withColumn("tail_line", F.col("line") + F.col("count") - length).join(tail, ["doc_id", "tail_line"])
                .select("doc_id", "line", "count", "head", "tail"))
        later = _named(here.withColumn("size", F.col("count")), ["size", "head", "tail"])
        later = later.where(F.struct("doc_id", "line") > F.col("name")).select("doc_id", "line", "count")
        found = later if found is None else found.unionByName(later)
        if 2 * length > min_words:
            break
        ahead = Window.partitionBy("doc_id").orderBy("line").rangeBetween(length, length)
        pairs = names.withColumn("next", F.first("name").over(ahead)).where("next is not null")
        names = written(_named(pairs.withColumnRenamed("name", "head"), ["head", "next"]), "run-names")
        length *= 2
    return found


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines whose numbers, among the lines with a word, are in ``gone``."""
    lines = F.split(text, "\n")
    worded = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(WORD), i)), lambda i: i.isNotNull())
    drop = F.transform(F.array(worded), lambda w: F.transform(gone, lambda k: w[k]))[0]
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop)
    return F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda i: x[i]), "\n"))[0]


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, removed: str = "n_removed_lines") -> DataFrame:
    """Delete every line that lies in a run of ``min_words`` or more words seen earlier.

    Needs ``doc_id`` (a unique integer) and ``text``.  All rows and columns
    stay; ``text`` loses the repeated lines and ``removed`` (a long) counts
    them.  The first copy of a run stays.  Lines are equal if all their
    characters are; lines without words neither break a run nor count.  A null
    text and a row without a ``doc_id`` stay as they are.
    """
    runs = repeated_runs(docs.select("doc_id", "text").where("doc_id is not null"), min_words)
    gone = (runs.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("count") - 1)).alias("k"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("k")).alias("__gone")))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("__gone")))
    return docs.join(gone, "doc_id", "left").withColumns(
        {"text": text, removed: F.coalesce(F.size("__gone"), F.lit(0)).cast("long")}).drop("__gone")
