"""Column expressions that read the feed's and the request log's text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the ends of a price and of a requested year.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
# A finite decimal number: optional sign, digits with an optional point,
# optional exponent.  \z anchors at the true end of the text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A date written exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A requested year: one to nine ASCII digits.
YEAR_PATTERN = r"^[0-9]{1,9}\z"
# Characters stripped around a requested year: spaces, tabs, CR and LF.
_YEAR_EDGE = r"^[ \t\r\n]+|[ \t\r\n]+$"

_INFINITY = float("inf")


def strip_edges(text: Column) -> Column:
    """Remove white space from both ends of a string."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_decimal(text: Column) -> Column:
    """Read text as a finite double, or null.

    Surrounding white space is ignored.  Empty text, ``NaN``, ``n/a``,
    infinities, hexadecimal or suffixed forms and anything else that is not a
    plain decimal number become null, as does a number too large for a double.
    """
    stripped = strip_edges(text)
    value = stripped.try_cast("double")
    return F.when(stripped.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_INFINITY)), value)


def is_iso_date(text: Column) -> Column:
    """True if text is a real calendar day written exactly yyyy-MM-dd."""
    return (F.coalesce(text.rlike(ISO_DATE_PATTERN), F.lit(False))
            & F.try_to_date(text, "yyyy-MM-dd").isNotNull())


def parse_iso_date(text: Column) -> Column:
    """The date of a yyyy-MM-dd text, or null if the text is not a real day."""
    return F.when(is_iso_date(text), F.try_to_date(text, "yyyy-MM-dd"))


def has_ticker(ticker: Column) -> Column:
    """True if the ticker is present and not empty (it is never trimmed)."""
    return ticker.isNotNull() & (F.length(ticker) > 0)


def line_number(c0: Column) -> Column:
    """The feed's leading index column read as an integer."""
    return c0.try_cast("bigint")


def body_fields(body: Column) -> Column:
    """A request body split on commas, empty fields kept."""
    return F.split(body, ",", -1)


def requested_ticker(body: Column) -> Column:
    """First field of a request body, exactly as written."""
    return F.get(body_fields(body), 0)


def requested_year_text(body: Column) -> Column:
    """Second field of a request body with spaces, tabs, CR and LF removed from its ends."""
    return F.regexp_replace(F.get(body_fields(body), 1), _YEAR_EDGE, "")


def requested_year(body: Column) -> Column:
    """The requested year as an integer, or null if the second field is not 1-9 ASCII digits."""
    text = requested_year_text(body)
    return F.when(text.rlike(YEAR_PATTERN), text.try_cast("int"))
