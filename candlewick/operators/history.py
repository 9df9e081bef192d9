"""Packing indicator rows into one stored history row per ticker, and back.

A history row holds the ticker, its dates in ascending order and eleven value
lists aligned with the dates by position.  Packing gathers structs of the
whole day and sorts them once, so every list comes out in the same order and
a null value stays a null element (a plain ``collect_list`` of one column
would drop it and break the alignment).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.schema import HISTORY_LIST_COLUMNS, HISTORY_SCHEMA, VALUE_COLUMNS


def column_series(bars: DataFrame, column: str = "close") -> DataFrame:
    """One row per ticker: its dates ascending and ``column``'s values at the same positions."""
    days = F.sort_array(F.collect_list(F.struct(F.col("date"), F.col(column).alias("value"))))
    return (bars.groupBy("ticker").agg(days.alias("_days"))
            .select("ticker",
                    F.transform("_days", lambda d: d["date"]).alias("dates"),
                    F.transform("_days", lambda d: d["value"]).alias(column)))


def _field_list(array: str, field: str) -> Column:
    """The list of one field of an array of structs."""
    return F.transform(array, lambda d: d[field])


def pack_history(indicators: DataFrame) -> DataFrame:
    """One history row per ticker from its indicator rows (one row per day)."""
    days = F.sort_array(F.collect_list(F.struct("date", *VALUE_COLUMNS)))
    lists = [_field_list("_days", "date").alias("dates")]
    lists += [_field_list("_days", c).alias(c) for c in VALUE_COLUMNS]
    return (indicators.groupBy("ticker").agg(days.alias("_days"))
            .select("ticker", *lists)
            .select(*HISTORY_SCHEMA.fieldNames()))


def _list_size(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.size(name))


def well_formed(history: DataFrame) -> Column:
    """True for a history row whose twelve lists are all non-null and of equal length."""
    cond = F.lit(True)
    for name in HISTORY_LIST_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    for name in VALUE_COLUMNS:
        cond = cond & (F.size(name) == F.size("dates"))
    return F.coalesce(cond, F.lit(False))


def unpack_history(history: DataFrame, columns: list[str] | None = None,
                   keep_year: bool = False) -> DataFrame:
    """One row per ticker and list position: ``pos`` from 0, ``date`` and the value columns.

    Only well-formed rows are unpacked (see :func:`store_audit` for the
    others).  Lists are not re-sorted: positions keep their stored order.
    ``columns`` limits the value lists that are zipped, so a chart that needs
    two lists does not carry twelve.
    """
    values = columns if columns is not None else VALUE_COLUMNS
    zipped = F.arrays_zip(F.col("dates").alias("date"), *[F.col(c) for c in values])
    days = (history.where(well_formed(history))
            .select("ticker", F.posexplode(zipped).alias("pos", "_day"))
            .select("ticker", F.col("pos").cast("int").alias("pos"),
                    F.col("_day.date").alias("date"),
                    *[F.col(f"_day.{c}").alias(c) for c in values]))
    if keep_year:
        days = days.withColumn("year", F.year("date"))
    return days


def store_audit(history: DataFrame) -> DataFrame:
    """Alignment check of every stored row: list lengths, null lists, date order."""
    null_lists = sum(F.col(c).isNull().cast("int") for c in HISTORY_LIST_COLUMNS)
    lengths_equal = well_formed(history)
    dates = F.col("dates")
    steps_up = F.forall(F.zip_with(F.slice(dates, 2, F.greatest(F.size(dates) - 1, F.lit(0))),
                                   F.slice(dates, 1, F.greatest(F.size(dates) - 1, F.lit(0))),
                                   lambda later, earlier: later > earlier),
                        lambda ok: ok)
    ascending = F.coalesce(dates.isNotNull()
                           & ~F.exists(dates, lambda d: d.isNull())
                           & steps_up, F.lit(False))
    return history.select(
        "ticker",
        _list_size("dates").alias("n_dates"),
        null_lists.cast("int").alias("null_lists"),
        lengths_equal.alias("lengths_equal"),
        ascending.alias("dates_ascending"),
        (lengths_equal & ascending).alias("ok"))
