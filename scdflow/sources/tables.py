"""Named Parquet tables of a warehouse folder, and typed empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdflow.spec import DIM_SCHEMA, LEDGER_SCHEMA
from scdflow.sources.storage import is_committed, path_exists, rename

#: Parts that shuffles deal rows to at least, before Spark joins small ones into tasks of about ``TASK_BYTES``.
LEAST_PARTS = 200
TASK_BYTES = "8m"
#: Rows that a task sorts to join them, where their number is known beforehand.
TASK_ROWS = 250_000


def shuffle_parts(spark: SparkSession) -> int:
    """Into how many parts a large shuffle deals its rows: the session's number, but ``LEAST_PARTS`` at least."""
    return max(LEAST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Shuffles of what runs within it make small tasks; the session's settings return afterwards.

    A task that merges versions sorts for several joins and windows at once, so it
    needs many times the memory of the bytes that it reads.
    """
    wanted = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_parts(spark)),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer splits than the cluster has cores.

    A table stored as one large row group is read by a single task, which
    would serialize the JSON validation behind it.  A scan that already has
    a split per core (any large table) is left alone, so no shuffle is added
    where the input is already parallel.  Apply it after the filters, which
    Spark does not push through a round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def by_folder(df: DataFrame, folders: int, key: str, *columns: str) -> DataFrame:
    """``df`` dealt for a write partitioned by ``columns`` into about ``folders`` folders.

    A task gets few folders, so small tables don't wait for one task to create all
    files.  Where the session has more shuffle partitions than that, the rows of a
    folder are dealt over several tasks by ``key``.  Spark splits parts that are too
    large for a task, so a larger table is written by more tasks, not by larger ones.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(max(1, tasks // folders))))
    return dealt.hint("rebalance", *columns, "_part").drop("_part")


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one is there.

    Returns whether the table was created.  An existing table, committed or
    being written, is never touched (``mode("ignore")``).
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def create_dimension_if_absent(spark: SparkSession, path: str) -> bool:
    """Create the empty dimension table (nine fixed columns) if absent."""
    return create_if_absent(spark, path, DIM_SCHEMA)


def compacted_copy(ledger_path: str) -> str:
    """Where a ledger's compaction is written before it replaces the ledger."""
    return f"{ledger_path.rstrip('/')}.compacted"


def create_ledger_if_absent(spark: SparkSession, path: str) -> bool:
    """Create the empty offset ledger table if absent; a finished compaction that awaits its place takes it."""
    copy = compacted_copy(path)
    if not path_exists(spark, path) and is_committed(spark, copy):
        rename(spark, copy, path)
        return False
    return create_if_absent(spark, path, LEDGER_SCHEMA)
