"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.session import new_work_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to shared storage and read it back.

    Later steps then start from files that outlive any executor, instead of
    computing the frame again for each use.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
