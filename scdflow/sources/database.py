"""A dimension kept in a database, read and appended over JDBC.

The database's driver must be on Spark's class path.  Credentials belong in
``properties``, which are passed to the driver as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scdflow.spec import CUSTOMER, DimensionSpec

#: Rows that travel in one round trip.
FETCH_ROWS = 10_000


def read_options(url: str, table: str, first_day: dt.date, last_day: dt.date, connections: int) -> dict[str, str]:
    """Options that read ``table`` over several connections, each taking a range of processing days.

    The days only say where the ranges are cut: versions outside them are read too.
    """
    return {
        "url": url,
        "dbtable": table,
        "fetchsize": str(FETCH_ROWS),
        "partitionColumn": "effective_date",
        "lowerBound": first_day.isoformat(),
        "upperBound": last_day.isoformat(),
        "numPartitions": str(connections),
    }


def read_dimension(spark: SparkSession, url: str, table: str, first_day: dt.date, last_day: dt.date, connections: int = 16,
                   properties: dict[str, str] | None = None, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The stored dimension; filters on it are evaluated by the database."""
    options = read_options(url, table, first_day, last_day, connections) | (properties or {})
    return spark.read.format("jdbc").options(**options).load().select(*spec.columns)


def write_options(url: str, table: str, connections: int) -> dict[str, str]:
    """Options that append to ``table`` in batches over at most ``connections`` connections."""
    return {"url": url, "dbtable": table, "batchsize": str(FETCH_ROWS), "numPartitions": str(connections)}


def append_versions(versions: DataFrame, url: str, table: str, connections: int = 16,
                    properties: dict[str, str] | None = None, spec: DimensionSpec = CUSTOMER) -> None:
    """Append versions to ``table``.

    Each partition is a transaction of its own, so a run that stops half-way
    leaves whole partitions behind.  Surrogate keys are the same on every run:
    give the table a unique key on them, or append to an empty staging table and
    insert from there what is new.
    """
    options = write_options(url, table, connections) | (properties or {})
    versions.select(*spec.columns).write.format("jdbc").options(**options).mode("append").save()
