"""Line-first quality rules for web text, as column expressions.

Every line is judged on its own: menus, headings without an end, noise from
symbols or capitals, repeated words and stock phrases are removed.  A document
that loses too much of its text that way is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.expressions import BLANKS, WORD, bind

SYMBOLS = "#*$%&|<>"
# Phrases of page furniture; a short line that holds one is not content.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "click here", "read more", "sign up", "log in", "subscribe to", "enable javascript", "back to top",
)
BOILERPLATE_WORDS = 15
# A line this short must end like a sentence, or it is a heading or a menu entry.
SHORT_LINE_WORDS = 4
# Largest share of a document's words that its removed lines may hold.
MOST_LOST = 0.4


def _repeat_words(words: Column) -> Column:
    """Words that lie in three-word windows found at least twice in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = lambda p: F.filter(p, lambda x, k: (
            ((k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | (F.get(p, k + 1)["h"] == x["h"])))
        starts = bind(placed, lambda p: F.sort_array(F.transform(repeated(p), lambda x: x["i"])))
        # Overlapping windows count each word once: a window adds the words up to the next one's start.
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    count = bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > 3, count).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs (null text: all 0).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters among ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``, the words in three-word windows
    that occur at least twice.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    plain = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        plain.cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))


def _line_fails(line: Column) -> Column:
    words = F.regexp_count(line, F.lit(WORD))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    shouts = F.regexp_count(line, F.lit("!!|[?]{2}"))
    capitals = F.regexp_count(line, F.lit(r"\p{Lu}{2}"))
    distinct = F.size(F.array_distinct(F.split(line, BLANKS)))
    open_end = ~F.rtrim(line).rlike(r"[\p{P}\p{Sm}]$")
    return bind(words, lambda n: (n > 0) & (
        (4 * symbols > n) | (3 * shouts > n) | ((n > 3) & (capitals > n))
        | ((n >= 12) & (4 * distinct < n))
        | ((n <= SHORT_LINE_WORDS) & open_end)
        | ((n <= BOILERPLATE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE)))))


def cleaned_text(text: Column) -> Column:
    """The text without the lines that fail a rule; lines without words stay (null stays null)."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda line: ~_line_fails(line)), "\n")


def judge_quality(docs: DataFrame, name: str = "quality") -> DataFrame:
    """Add one struct column ``name`` with the measures, the cleaned text and the verdict.

    Fields: those of :func:`text_measures`, ``base_failed`` (fewer than 50
    words, or more than half of them in repeated windows), ``cleaned`` and
    ``kept``.  A document is kept if it passes the base rules and its failed
    lines hold at most ``MOST_LOST`` of its words.  A null text has no words and
    is not kept.  Every row and column of ``docs`` stays as it is, except that a
    column called ``name`` is replaced.
    """
    measured = docs.withColumn(name, F.struct(text_measures(F.col("text")).alias("m"),
                                              cleaned_text(F.col("text")).alias("cleaned")))
    m = F.col(f"{name}.m")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    left = F.coalesce(F.regexp_count(F.col(f"{name}.cleaned"), F.lit(WORD)), F.lit(0))
    kept = ~failed & (left >= (1 - MOST_LOST) * m["n_words"])
    fields = [m[f].alias(f) for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.withColumn(name, F.struct(*fields, failed.alias("base_failed"),
                                              F.col(f"{name}.cleaned").alias("cleaned"), kept.alias("kept")))
