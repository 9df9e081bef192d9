import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions.parsing import is_iso_date, parse_decimal, requested_year

_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_decimal(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\f\v")
    if not _PLAIN.fullmatch(stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
        return int(text[:4]) > 0
    except ValueError:
        return False


# Strings over an alphabet chosen to hit the edge cases of number and date text.
texts = st.one_of(st.none(), st.text(alphabet="0123456789+-.eE nNaA/\t-x", max_size=12),
                  st.sampled_from(["NaN", "n/a", "1e999", "-1e-999", " 1.5 ", "+.5", "1.", ".",
                                   "0x10", "1d", "2019-02-30", "2020-02-29", "0000-00-00",
                                   "2021-13-01", "99999999999999999999"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_decimal_parse_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [expected_decimal(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_iso_date_check_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(is_iso_date(F.col("t"))).collect()]
    assert got == [expected_date(v) for v in values]


def test_requested_year_rules(spark):
    bodies = ["A,2020", "A, 2020", "A,\t2020\r\n", "A,2020,x", "A,", "A", "A,20x5", "A,2024.0",
              "A,１２", "A,1234567890", "A,123456789", None]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(requested_year(F.col("b"))).collect()]
    assert got == [2020, 2020, 2020, 2020, None, None, None, None, None, None, 123456789, None]
