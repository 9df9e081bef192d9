"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

The Spark result is written to Parquet and DuckDB computes the multiset
difference in both directions, so results of any size are compared without
collecting them, and doubles are compared exactly.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame

TABLES = ("bar_feed", "request_log", "stock_store")


def duckdb_connection(table_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def difference(df: DataFrame, sql: str, table_dir: str, scratch: str | None = None) -> dict:
    """Rows only in Spark's result, only in DuckDB's, and both row counts."""
    scratch = scratch or tempfile.mkdtemp(prefix="compare-")
    out = os.path.join(scratch, f"result-{uuid.uuid4().hex[:8]}")
    df.write.parquet(out)
    con = duckdb_connection(table_dir)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE TEMP TABLE spark_rows AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE sql_rows AS SELECT {cols} FROM ({sql})")
    only_spark = con.execute(
        "SELECT count(*) FROM (SELECT * FROM spark_rows EXCEPT ALL SELECT * FROM sql_rows)").fetchall()[0][0]
    only_sql = con.execute(
        "SELECT count(*) FROM (SELECT * FROM sql_rows EXCEPT ALL SELECT * FROM spark_rows)").fetchall()[0][0]
    n_spark = con.execute("SELECT count(*) FROM spark_rows").fetchall()[0][0]
    n_sql = con.execute("SELECT count(*) FROM sql_rows").fetchall()[0][0]
    sample = con.execute(
        "SELECT * FROM (SELECT 'spark' AS side, * FROM (SELECT * FROM spark_rows EXCEPT ALL SELECT * FROM sql_rows) "
        "UNION ALL SELECT 'sql', * FROM (SELECT * FROM sql_rows EXCEPT ALL SELECT * FROM spark_rows)) "
        "LIMIT 6").fetchall()
    con.close()
    return {"only_spark": only_spark, "only_sql": only_sql, "spark_rows": n_spark,
            "sql_rows": n_sql, "sample": sample}
