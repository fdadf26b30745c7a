"""The message log: reading it, seeking into it and publishing to it.

A log is any DataFrame with a log source's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``).  In production it is read
with ``format("kafka")``; offline it is a Parquet table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.records import decode_utf8


def read_log(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Read a message log as a batch.

    With ``fmt="kafka"`` the ``options`` (``kafka.bootstrap.servers``,
    ``subscribe`` or ``assign``, ``startingOffsets`` ...) go to the Kafka source
    and ``path`` is ignored.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load() if path is None else reader.load(path)


def messages(log: DataFrame) -> DataFrame:
    """The log's rows with the offset and timestamp named as the jobs use them."""
    return log.select(
        "topic",
        "partition",
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        "key",
        "value",
    )


def topic_scan(log: DataFrame) -> DataFrame:
    """Every message with key and payload decoded as UTF-8 where they are valid.

    Invalid UTF-8 gives null; nothing is trimmed or normalized and JSON escapes
    are left as written.
    """
    return messages(log).select(
        "topic",
        "partition",
        "msg_offset",
        "ts",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("payload_text"),
    )


def scan_from_offset(log: DataFrame, topic: str, partition: int, start: int) -> DataFrame:
    """Messages of one topic partition from ``start`` on, inclusive.

    On Parquet the predicates reach the scan as pushed filters; with Kafka the
    equivalent is the ``assign`` and ``startingOffsets`` options.
    """
    return (
        log.where((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= start))
        .select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("ts"), F.col("value").alias("payload"))
    )


def first_offset(log: DataFrame, topic: str, partition: int) -> DataFrame:
    """One-row frame holding the smallest offset of a topic partition."""
    return log.where((F.col("topic") == topic) & (F.col("partition") == partition)).agg(
        F.min("offset").alias("first_offset")
    )


def publish(messages_df: DataFrame, path: str | None = None, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Append messages (``key``, ``value``, ``topic`` ... columns) to a log.

    Kafka assigns offsets itself; a Parquet log needs them already set.
    """
    writer = messages_df.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
