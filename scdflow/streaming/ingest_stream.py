"""Stream the log into bronze from the ledger's positions, exactly once across restarts.

Each micro-batch is landed under ``batch_id=stream-<n>`` with dynamic
partition overwrite, so a micro-batch replayed after a failure rewrites its
own folders instead of adding copies; ledger rows are appended only after
the landing commits.  The checkpoint records which source files (or Kafka
offsets) each micro-batch covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.plans.ingest_jobs import _workspace_ledger, advance_ledger, ledger_rows
from scdflow.sources import bronze
from scdflow.sources.storage import fresh_location
from scdflow.sources.topic import messages
from scdflow.streaming.source import batch_time, log_beyond_ledger, run_to_end


def stream_batch_id(batch_id: int) -> str:
    return f"stream-{batch_id:010d}"


def land_micro_batch(df: DataFrame, batch_id: int, bronze_root: str, ledger_path: str, checkpoint: str) -> DataFrame | None:
    """Land one micro-batch and advance the ledger; returns the landed rows (None when empty)."""
    if df.isEmpty():
        return None
    spark = df.sparkSession
    now = batch_time(spark, checkpoint, batch_id)
    bid = stream_batch_id(batch_id)
    bronze.land(bronze.landing_rows(messages(df), F.lit(now), bid), bronze_root)
    landed = bronze.read_bronze(spark, bronze_root, batch_id=bid)
    advance_ledger(ledger_rows(landed, now), ledger_path)
    return landed


def start_ingest(spark: SparkSession, source: str, ledger_path: str, bronze_root: str, checkpoint: str,
                 fmt: str = "parquet", options: dict[str, str] | None = None, available_now: bool = True):
    """Start the bronze ingestion stream; with ``available_now`` it stops once the source is drained."""
    stream = log_beyond_ledger(spark, source, ledger_path, checkpoint, fmt, options)
    writer = (
        stream.writeStream.foreachBatch(lambda df, n: land_micro_batch(df, n, bronze_root, ledger_path, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_topic_stream(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Stream the whole log into bronze from the stored ledger's positions; returns what landed."""
    workspace = workspace or fresh_location(spark, "ingest_stream")
    ledger = _workspace_ledger(spark, tables_dir, workspace)
    root = f"{workspace}/bronze"
    run_to_end(start_ingest(spark, f"{tables_dir}/crm_topic.parquet", ledger, root, f"{workspace}/checkpoint"))
    return bronze.read_bronze(spark, root).select(
        "topic", "partition", "msg_offset", F.col("payload_bytes").alias("payload")
    )
