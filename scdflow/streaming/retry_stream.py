"""Pass the log on as a stream without producer retries.

A producer that gets no answer sends the same bytes again, soon after.  A message's
clock is the greatest timestamp of its topic partition so far.  It is a retry when the
nearest message before it with the same key and value has a clock at most ``window``
behind its own, so the same bytes sent again much later pass.

Each micro-batch leaves behind what the next one must remember: the digest and clock of
the last copy of every message within the window.  A micro-batch that is repeated reads
the memory of the one before it again and replaces its own output.  Topic partitions
must arrive in offset order, as they do from Kafka.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.operators.offsets import OFFSET_BUCKET
from scdflow.sources import bronze
from scdflow.sources.storage import fresh_location
from scdflow.sources.topic import messages
from scdflow.streaming.ingest_stream import stream_batch_id
from scdflow.streaming.source import batch_time, read_log_stream, run_to_end

WINDOW = dt.timedelta(hours=1)

PARTITION = ["topic", "partition"]
DIGESTS = ["key_digest", "value_digest"]
COPY = [*PARTITION, *DIGESTS]
MEMORY_SCHEMA = "topic STRING, partition INT, key_digest STRING, value_digest STRING, msg_offset BIGINT, clock TIMESTAMP"
PASSED_SCHEMA = "topic STRING, partition INT, msg_offset BIGINT, ts TIMESTAMP, payload BINARY"


def known_messages(batch: DataFrame, memory: DataFrame) -> DataFrame:
    """The messages of ``batch`` by digest, and the remembered ones with their clock for a timestamp."""
    new = batch.select(*PARTITION, F.sha2("key", 256).alias("key_digest"), F.sha2("value", 256).alias("value_digest"), "msg_offset", "ts")
    return new.withColumn("is_new", F.lit(True)).unionByName(memory.withColumnRenamed("clock", "ts").withColumn("is_new", F.lit(False)))


def with_clock(known: DataFrame) -> DataFrame:
    """Add ``clock``, the greatest timestamp up to each message, and the ``_bucket`` of offsets within which it was looked for.

    What earlier buckets contribute is one number for each of them, sent to the rows.
    """
    known = known.withColumn("_bucket", F.floor(F.col("msg_offset") / OFFSET_BUCKET))
    earlier = Window.partitionBy(*PARTITION).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    latest = known.groupBy(*PARTITION, "_bucket").agg(F.max("ts").alias("_latest"))
    latest = latest.select(*PARTITION, "_bucket", F.max("_latest").over(earlier).alias("_so_far"))
    up_to_here = Window.partitionBy(*PARTITION, "_bucket").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = known.join(F.broadcast(latest), [*PARTITION, "_bucket"])
    return timed.withColumn("clock", F.greatest("_so_far", F.max("ts").over(up_to_here))).drop("_so_far")


def retries(known: DataFrame, window: dt.timedelta) -> DataFrame:
    """Positions of the new messages whose nearest copy before them has a clock at most ``window`` behind.

    Copies are looked for within a bucket of offsets first.  Only the first message of
    a bucket is then compared with the buckets before, so that bytes sent very often
    don't meet in one task.
    """
    copies = Window.partitionBy(*PARTITION, "_bucket", *DIGESTS)
    timed = with_clock(known).withColumns({"_before": F.lag("clock").over(copies.orderBy("msg_offset")), "_last": F.max("clock").over(copies)})
    firsts = Window.partitionBy(*COPY, F.when(F.col("_before").isNotNull(), F.col("msg_offset"))).orderBy("_bucket")
    before = F.coalesce("_before", F.lag("_last").over(firsts))
    return timed.drop("ts").withColumn("_before", before).where("is_new").where(F.col("clock") <= F.col("_before") + F.lit(window)).select(*PARTITION, "msg_offset")


def still_remembered(known: DataFrame, window: dt.timedelta) -> DataFrame:
    """The last copy of every message whose clock is within ``window`` of its topic partition's.

    Those are the messages from the first one on that is stamped within the window.
    """
    now = known.groupBy(*PARTITION).agg(F.max("ts").alias("_now"))
    since = known.join(F.broadcast(now), PARTITION).where(F.col("ts") >= F.col("_now") - F.lit(window)).groupBy(*PARTITION).agg(F.min("msg_offset").alias("_since"))
    recent = with_clock(known.join(F.broadcast(since), PARTITION).where("msg_offset >= _since").drop("_since"))
    return recent.groupBy(*COPY).agg(F.max(F.struct("msg_offset", "clock")).alias("_last")).select(*COPY, "_last.*")


def pass_on(df: DataFrame, batch_id: int, root: str, checkpoint: str, window: dt.timedelta) -> None:
    """Land one micro-batch, retries included, and pass on the messages that are none."""
    spark, folder = df.sparkSession, f"batch={batch_id:010d}"
    now = F.lit(batch_time(spark, checkpoint, batch_id))
    bronze.land(bronze.landing_rows(messages(df), now, stream_batch_id(batch_id)), f"{root}/bronze")
    memory = spark.createDataFrame([], MEMORY_SCHEMA)
    if batch_id > 0:
        memory = spark.read.schema(MEMORY_SCHEMA).parquet(f"{root}/memory/batch={batch_id - 1:010d}")
    known = known_messages(messages(df), memory)
    passed = messages(df).join(retries(known, window), [*PARTITION, "msg_offset"], "left_anti")
    passed.select(*PARTITION, "msg_offset", "ts", F.col("value").alias("payload")).write.mode("overwrite").parquet(f"{root}/passed/{folder}")
    still_remembered(known, window).write.mode("overwrite").parquet(f"{root}/memory/{folder}")


def start_passing_on(spark: SparkSession, source: str, root: str, checkpoint: str, window: dt.timedelta = WINDOW, fmt: str = "parquet",
                     options: dict[str, str] | None = None, available_now: bool = True):
    """Start the stream; ``root`` gets ``bronze``, ``passed`` and ``memory``."""
    writer = read_log_stream(spark, source, fmt, options).writeStream.foreachBatch(
        lambda df, n: pass_on(df, n, root, checkpoint, window)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_without_retries(spark: SparkSession, tables_dir: str, window: dt.timedelta = WINDOW, workspace: str | None = None) -> DataFrame:
    """Stream the whole log and return the messages that are no retries."""
    workspace = workspace or fresh_location(spark, "without_retries")
    run_to_end(start_passing_on(spark, f"{tables_dir}/crm_topic.parquet", workspace, f"{workspace}/checkpoint", window))
    return spark.read.schema(PASSED_SCHEMA).parquet(f"{workspace}/passed").select("topic", "partition", "msg_offset", "ts", "payload")


# The messages passed on, stated in SQL over the stored log (DuckDB dialect).
STREAM_WITHOUT_RETRIES_SQL = """
WITH timed AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS clock FROM crm_topic
)
SELECT topic, partition, "offset" AS msg_offset, "timestamp" AS ts, value AS payload FROM timed
QUALIFY coalesce(clock - lag(clock) OVER (PARTITION BY topic, partition, key, value ORDER BY "offset") > INTERVAL 1 HOUR, true)
"""
