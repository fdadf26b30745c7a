"""Intermediate results kept as Parquet tables in the cluster's shared folder.

A stage that several later steps read is written once.  A lost executor then
costs its running tasks, never the stages before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdflow.sources.storage import fresh_location


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back."""
    spark, schema = df.sparkSession, df.schema
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def stored_place() -> Column:
    """Where a row of a written table stands: rising from file to file and from row to row.

    Only for a DataFrame that reads Parquet files.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return F.coalesce(part, F.lit(0)) * F.lit(1 << 32) + F.col("_metadata.row_index")
