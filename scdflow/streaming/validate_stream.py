"""Validate the log as a stream: valid records and quarantined messages go to separate sinks.

Both sinks are written per micro-batch into ``batch=<n>`` folders with
overwrite, so a replayed micro-batch replaces its own output and the
checkpoint guarantees every message is handled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.records import classify_payloads
from scdflow.operators.validation import RECORD_COLUMNS, quarantine_rows
from scdflow.sources.storage import fresh_location
from scdflow.sources.topic import messages
from scdflow.streaming.source import read_log_stream, run_to_end

VALID_SCHEMA = (
    "topic STRING, partition INT, msg_offset BIGINT, ts TIMESTAMP, nome STRING, sobrenome STRING, "
    "idade INT, email STRING, data_cadastro DATE"
)
QUARANTINE_SCHEMA = "topic STRING, partition INT, msg_offset BIGINT, payload BINARY, reason STRING"


def route_micro_batch(df: DataFrame, batch_id: int, valid_root: str, quarantine_root: str) -> None:
    """Write one micro-batch's valid records and invalid messages to their sinks."""
    classified = classify_payloads(messages(df), "value").persist()
    try:
        folder = f"batch={batch_id:010d}"
        classified.where(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
            f"{valid_root}/{folder}"
        )
        quarantine_rows(classified).write.mode("overwrite").parquet(f"{quarantine_root}/{folder}")
    finally:
        classified.unpersist()


def start_validation(spark: SparkSession, source: str, valid_root: str, quarantine_root: str, checkpoint: str,
                     fmt: str = "parquet", options: dict[str, str] | None = None, available_now: bool = True):
    stream = read_log_stream(spark, source, fmt, options)
    writer = stream.writeStream.foreachBatch(
        lambda df, n: route_micro_batch(df, n, valid_root, quarantine_root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def routed(spark: SparkSession, valid_root: str, quarantine_root: str) -> DataFrame:
    """One row per message handled so far: position, whether it was valid, and why not."""
    valid = spark.read.schema(VALID_SCHEMA).parquet(valid_root).select(
        "topic", "partition", "msg_offset", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root).select(
        "topic", "partition", "msg_offset", F.lit(False).alias("valid"), "reason"
    )
    return valid.unionByName(bad)


def validate_stream(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Validate the whole log as a stream and return the routing of every message."""
    workspace = workspace or fresh_location(spark, "validate_stream")
    valid_root, quarantine_root = f"{workspace}/valid", f"{workspace}/quarantine"
    run_to_end(start_validation(spark, f"{tables_dir}/crm_topic.parquet", valid_root, quarantine_root, f"{workspace}/checkpoint"))
    return routed(spark, valid_root, quarantine_root)
