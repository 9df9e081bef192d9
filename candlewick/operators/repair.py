"""Repair of stored histories whose lists do not fit together.

Earlier runs stored dates and prices in the order of their file but indicators in date
order, and sometimes lost a list or the end of one.  As long as dates and prices are whole, they
can be brought into date order, and missing indicators computed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.history import pack_history, store_audit
from candlewick.operators.indicators import indicator_table
from candlewick.schema import HISTORY_SCHEMA, INDICATOR_COLUMNS, STORED_PRICE_COLUMNS

INTACT, REPAIRED, BROKEN = "intact", "repaired", "broken"


def repair_histories(history: DataFrame) -> DataFrame:
    """Every stored row with its ``state``; rows that can be repaired have their lists repaired.

    * ``intact``: the row passes :func:`candlewick.operators.history.store_audit` and stays as it is;
    * ``repaired``: dates and the four prices are lists of one length without missing or
      repeated dates.  They are sorted together by date.  Indicator lists of that length stay, others are
      computed anew from the sorted prices; the volume trend becomes nulls, since
      volumes are not stored;
    * ``broken``: everything else, unchanged.

    Only rows that lack an indicator are spelled out by day and computed; a ticker has one row.
    """
    length = F.size("dates")
    whole = (F.col("dates").isNotNull() & ~F.exists("dates", lambda d: d.isNull()) & (F.size(F.array_distinct("dates")) == length))
    for c in STORED_PRICE_COLUMNS:
        whole = whole & F.col(c).isNotNull() & (F.size(c) == length)
    audit = store_audit(history).select("ticker", "ok")
    rows = (history.join(audit, "ticker").withColumn(
        "state", F.when(F.col("ok"), INTACT).when(F.coalesce(whole, F.lit(False)), REPAIRED).otherwise(BROKEN)).drop("ok"))
    repaired = F.col("state") == REPAIRED
    days = F.array_sort(F.arrays_zip("dates", *STORED_PRICE_COLUMNS))
    rows = rows.withColumn("days", F.when(repaired, days))
    in_order = lambda c: F.when(repaired, F.transform("days", lambda day: day[c])).otherwise(F.col(c))
    rows = rows.withColumns({c: in_order(c) for c in ("dates", *STORED_PRICE_COLUMNS)})

    fits = {c: F.coalesce(F.size(c) == length, F.lit(False)) for c in INDICATOR_COLUMNS}
    computed = [c for c in INDICATOR_COLUMNS if c != "vpt"]
    lacking = F.lit(False)
    for c in computed:
        lacking = lacking | ~fits[c]
    bars = (rows.where(repaired & lacking).select("ticker", F.inline("days")).withColumnRenamed("dates", "date")
            .withColumn("volume", F.lit(None).cast("double")))
    fresh = pack_history(indicator_table(bars)).select("ticker", *[F.col(c).alias(f"new_{c}") for c in computed])
    rows = rows.join(fresh, "ticker", "left")
    empty = F.array().cast("array<double>")
    new = {c: F.coalesce(F.col(f"new_{c}"), empty) for c in computed}
    new["vpt"] = F.array_repeat(F.lit(None).cast("double"), length)
    return rows.withColumns({c: F.when(repaired & ~fits[c], new[c]).otherwise(F.col(c)) for c in INDICATOR_COLUMNS}).select(
        "ticker", "state", *HISTORY_SCHEMA.fieldNames()[1:])
