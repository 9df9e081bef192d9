"""Secret scanning with a ledger of scanned contents.

Every version of every file is stored once per content: its address is the
SHA-256 of its bytes.  The ledger remembers which contents each version of the
rules has seen, so a scan reads only new pairs of content and rules, and its
findings are joined back to every path and version that has that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Change this name with any change to the rules below: all contents are then scanned again.
RULES = "2"

# Each rule: kind, pattern, the group that is the secret, and its least length.
# Matches are leftmost and do not overlap; those that are too short are dropped.
BASE_RULES = (
    ("assign", r"""(?a)(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
MORE_RULES = (
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("url_login", r"(?a)\b[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:([^\s/@]{3,128})@", 1, 3),
    ("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
    ("hosted_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})", 0, 1),
)
FINDINGS = "blob string, rules string, findings array<struct<kind:string,start:int,end:int,base:boolean>>"


def _finders() -> list[tuple]:
    """Compiled rules, with the text that must occur before the pattern is tried."""
    keys = re.compile(r"(?a)(?i:passw|secret|token|api_?key)")
    # A run of 16 hex digits is found by its first long stretch; only then are all runs listed.
    quick = {"assign": keys, "hex": re.compile(r"[0-9a-f]{16}"), "access": re.compile("AKIA"),
             "private_key": re.compile("-----BEGIN "), "url_login": re.compile("://"),
             "signed_token": re.compile("eyJ"), "hosted_token": re.compile("gh[pousr]_|xox[abprs]-")}
    return [(kind, quick[kind], re.compile(pattern), group, least, base)
            for rules, base in ((BASE_RULES, True), (MORE_RULES, False)) for kind, pattern, group, least in rules]


def find_secrets(text: str, finders: list[tuple]) -> list[tuple[str, int, int, bool]]:
    """Spans (kind, start, end, base) in characters, by start and then in the order of the rules."""
    found = []
    for order, (kind, quick, pattern, group, least, base) in enumerate(finders):
        first = quick.search(text)
        if not first:
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, (kind, match.start(), match.end(), base)))
    return [x[2] for x in sorted(found)]


def _scan(blobs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = _finders()
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("base", pa.bool_())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "base"), x)) for x in find_secrets(text.as_py(), finders)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([RULES] * len(batch), pa.string()), pa.array(found, spans)],
                ["blob", "rules", "findings"])

    return blobs.select("blob", "text").mapInArrow(run, FINDINGS)


class Ledger:
    """Findings per content and rule version: a Parquet folder that only grows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """One row per scanned content and rule version, with its findings."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(hadoop):
            return self.spark.createDataFrame([], FINDINGS)
        # A job that was stopped and repeated may have added equal rows.
        return self.spark.read.schema(FINDINGS).parquet(self.path).dropDuplicates(["blob", "rules"])

    def scan(self, versions: DataFrame, text: str = "text") -> DataFrame:
        """Scan the contents that these rules have not seen; return all rows with their findings.

        ``versions`` has a row per path and version, with its content in the
        column ``text`` (null: empty).  All its rows and columns are returned
        without the content, plus ``blob``, the content's SHA-256, and
        ``findings``.  An empty table gives no rows.
        """
        content = F.coalesce(F.col(text), F.lit(""))
        addressed = versions.withColumn("blob", F.sha2(content, 256))
        seen = self.read().where(F.col("rules") == RULES).select("blob")
        new = addressed.select("blob", content.alias("text")).join(seen, "blob", "left_anti").dropDuplicates(["blob"])
        _scan(new).write.mode("append").parquet(self.path)
        findings = self.read().where(F.col("rules") == RULES).select("blob", "findings")
        return addressed.drop(text).join(findings, "blob")
