"""Read the log as a stream, land each micro-batch in bronze and merge it into the dimension.

Per micro-batch, in this order: land (replay-safe folders), validate and
quarantine, merge into the dimension store as one commit keyed by the
micro-batch id (a replayed id finds it committed and writes nothing), then
append ledger rows.  Empty micro-batches do nothing.  Windowed ranking is
not allowed on a streaming DataFrame, so the merge runs on the static
micro-batch inside ``foreachBatch``; the dimension store is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.plans.ingest_jobs import advance_ledger, ledger_rows, merge_landed
from scdflow.plans.store import DimensionStore
from scdflow.sources import bronze
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table
from scdflow.sources.topic import messages
from scdflow.streaming.ingest_stream import stream_batch_id
from scdflow.streaming.source import batch_time, log_beyond_ledger, run_to_end


def merge_micro_batch(df: DataFrame, batch_id: int, store: DimensionStore, bronze_root: str, ledger_path: str,
                      checkpoint: str) -> None:
    if df.isEmpty():
        return
    spark = df.sparkSession
    now = batch_time(spark, checkpoint, batch_id)
    bid = stream_batch_id(batch_id)
    merged = store.has(bid)
    if not merged:
        bronze.land(bronze.landing_rows(messages(df), F.lit(now), bid), bronze_root)
    batch = bronze.read_bronze(spark, bronze_root, batch_id=bid)
    if not merged:
        batch = merge_landed(store, batch, bid, now.date(), f"{bronze_root}/_quarantine")
    advance_ledger(ledger_rows(batch, now), ledger_path)


def start_merge(spark: SparkSession, source: str, store: DimensionStore, ledger_path: str, bronze_root: str,
                checkpoint: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                available_now: bool = True):
    stream = log_beyond_ledger(spark, source, ledger_path, checkpoint, fmt, options)
    writer = stream.writeStream.foreachBatch(
        lambda df, n: merge_micro_batch(df, n, store, bronze_root, ledger_path, checkpoint)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scd2_stream(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Stream the log through bronze into a copy of the stored dimension; returns the dimension."""
    workspace = workspace or fresh_location(spark, "scd2_stream")
    ledger = f"{workspace}/ledger"
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(read_table(spark, tables_dir, "client_dim"))
    run_to_end(start_merge(spark, f"{tables_dir}/crm_topic.parquet", store, ledger, f"{workspace}/bronze", f"{workspace}/checkpoint"))
    return store.read()
