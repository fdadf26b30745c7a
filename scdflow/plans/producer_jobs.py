"""The producer side: derive change feeds from known customers and prospects and publish them.

Offline, the log is a Parquet table; published messages are appended to a
log segment under the job's workspace with offsets continuing after the
partition's greatest one, in the stored log or published before.  Against a broker, pass ``fmt="kafka"``
to :func:`scdflow.sources.topic.publish`, which lets the broker assign
offsets and flushes before each task completes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date, utc_date
from scdflow.functions.records import encode_utf8, serialize_record
from scdflow.operators import sampling
from scdflow.sources.storage import fresh_location, is_committed
from scdflow.sources.tables import create_dimension_if_absent, read_table
from scdflow.sources.topic import publish
from scdflow.spec import DEFAULT_TOPIC

DEFAULT_DAY = "2026-04-01"
DEFAULT_SEED = 20260401
PUBLISH_PARTITION = 0

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def known_pool(dim: DataFrame) -> DataFrame:
    """One attribute tuple per email among the current rows: the producer's pool."""
    return sampling.one_row_per_key(sampling.distinct_current(dim))


def resample_changes(spark: SparkSession, tables_dir: str, n: int = 100_000, day: str = DEFAULT_DAY,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` known customers drawn with replacement, each with a registration date in the year to ``day``."""
    pool = known_pool(read_table(spark, tables_dir, "client_dim"))
    return sampling.resample_changes(pool, n, day, seed)


def mix_change_feed(spark: SparkSession, tables_dir: str, n: int = 100, p: float = 0.3, day: str = DEFAULT_DAY,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """A feed of ``n`` slots: known customers with probability ``p``, otherwise unused prospects."""
    pool = known_pool(read_table(spark, tables_dir, "client_dim"))
    return sampling.mix_change_feed(pool, read_table(spark, tables_dir, "prospects"), n, p, day, seed)


def next_offset(log: DataFrame, segment: str, topic: str = DEFAULT_TOPIC, partition: int = PUBLISH_PARTITION) -> int:
    """The first free offset of a topic partition, after the stored log and what ``segment`` already holds (0 when empty)."""
    spark, known = log.sparkSession, log.select("topic", "partition", "offset")
    if is_committed(spark, segment):
        known = known.unionByName(spark.read.parquet(segment).select("topic", "partition", "offset"))
    last = known.where((F.col("topic") == topic) & (F.col("partition") == partition)).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def as_messages(rows: DataFrame, first: int, order: str, ts: Column, topic: str = DEFAULT_TOPIC,
                partition: int = PUBLISH_PARTITION) -> DataFrame:
    """Keyless change-record messages numbered in ``order`` from offset ``first`` on.

    The numbering is a bucketed dense index over ``order``, never a window
    over the whole feed.
    """
    numbered = sampling.dense_index(rows, [order], "_seq", bucket=sampling.id_bucket(order))
    return numbered.select(
        "*",
        F.lit(None).cast("binary").alias("key"),
        encode_utf8(serialize_record()).alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(partition).alias("partition"),
        (F.lit(first).cast("long") + F.col("_seq")).alias("offset"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).drop("_seq")


def publish_and_confirm(messages_df: DataFrame, first: int, segment: str) -> DataFrame:
    """Append messages, numbered from ``first`` on, to a log segment and read back what was delivered."""
    publish(messages_df.select(*MESSAGE_COLUMNS, *[c for c in messages_df.columns if c not in MESSAGE_COLUMNS]),
            segment)
    return messages_df.sparkSession.read.parquet(segment).where(F.col("offset") >= first)


def publish_prospects(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Publish every prospect as a keyless message on partition 0, in prospect id order."""
    workspace = workspace or fresh_location(spark, "publish_prospects")
    log = read_table(spark, tables_dir, "crm_topic")
    prospects = read_table(spark, tables_dir, "prospects").withColumn(
        "data_cadastro", utc_date("captured_at")
    )
    segment = f"{workspace}/log_segment"
    first = next_offset(log, segment)
    msgs = as_messages(prospects, first, "prospect_id", F.col("captured_at"))
    delivered = publish_and_confirm(msgs.select(*MESSAGE_COLUMNS, "prospect_id"), first, segment)
    return delivered.select(
        "prospect_id", "topic", "partition", F.col("offset").alias("msg_offset"), "key", "value",
        F.col("timestamp").alias("ts"),
    )


def generate_change_feed(spark: SparkSession, tables_dir: str, n: int = 100, p: float = 0.3, day: str = DEFAULT_DAY,
                         seed: int = DEFAULT_SEED, workspace: str | None = None) -> DataFrame:
    """The producer end to end: ensure the dimension, mix known customers with prospects, publish."""
    workspace = workspace or fresh_location(spark, "generate_change_feed")
    create_dimension_if_absent(spark, f"{tables_dir.rstrip('/')}/client_dim.parquet")
    feed = mix_change_feed(spark, tables_dir, n, p, day, seed)
    log = read_table(spark, tables_dir, "crm_topic")
    stamp = F.lit(dt.datetime.combine(as_date(day), dt.time(0, 0), dt.timezone.utc))
    segment = f"{workspace}/log_segment"
    first = next_offset(log, segment)
    delivered = publish_and_confirm(as_messages(feed, first, "slot", stamp).select(*MESSAGE_COLUMNS), first, segment)
    return delivered.select(
        "topic", "partition", F.col("offset").alias("msg_offset"), "key", "value", F.col("timestamp").alias("ts")
    )


# What publishing the prospects returns, stated in SQL over the stored tables
# (DuckDB dialect), used by the tests as an independent statement of it.
PUBLISH_PROSPECTS_SQL = """
SELECT prospect_id, 'crm.clientes.cadastro' AS topic, 0 AS partition,
       (SELECT coalesce(max("offset"), -1) FROM crm_topic WHERE topic = 'crm.clientes.cadastro' AND partition = 0)
           + row_number() OVER (ORDER BY prospect_id) AS msg_offset,
       CAST(NULL AS BLOB) AS key,
       encode(CAST(json_object('nome', nome, 'sobrenome', sobrenome, 'idade', idade, 'email', email,
                               'data_cadastro', strftime(captured_at AT TIME ZONE 'UTC', '%Y-%m-%d')) AS VARCHAR))
           AS value,
       captured_at AS ts
FROM prospects
"""
