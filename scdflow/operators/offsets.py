"""The offset ledger: positions consumed per topic partition, and log diagnostics.

Ledger rows written before partitions were tracked have a null partition; they
refer to partition 0 of the registration topic.  A position is the greatest
``last_offset`` recorded for a pair, so rewinds and repeated rows never lower it
and duplicate appends are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scdflow.functions.dates import utc_date, utc_instant
from scdflow.operators.ordering import _null_safe_join, bucketed_next, bucketed_rank, bucketed_running_max
from scdflow.spec import DEFAULT_TOPIC, LEGACY_LEDGER_PARTITION

# Offsets per bucket when a per-partition ordering is split across tasks.
OFFSET_BUCKET = 1_000_000


def normalize_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with legacy (null) partitions resolved to partition 0 of the registration topic."""
    legacy = F.col("partition").isNull()
    return ledger.select(
        F.when(legacy, F.lit(DEFAULT_TOPIC)).otherwise(F.col("kafka_topic")).alias("topic"),
        F.coalesce(F.col("partition"), F.lit(LEGACY_LEDGER_PARTITION)).alias("partition"),
        "last_offset",
        "exec_date",
    )


def high_water(ledger: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Greatest recorded offset per (topic, partition), optionally counting only rows written by ``as_of``."""
    rows = normalize_ledger(ledger)
    if as_of is not None:
        rows = rows.where(F.col("exec_date") <= F.lit(utc_instant(as_of)))
    return rows.groupBy("topic", "partition").agg(
        F.max("last_offset").alias("last_offset"), F.count(F.lit(1)).alias("ledger_rows")
    )


def log_partitions(log: DataFrame) -> DataFrame:
    """Per (topic, partition) of the log: message count and offset range."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("log_start"),
        F.max("offset").alias("log_end"),
    )


def resume_positions(log: DataFrame, ledger: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per log partition: high-water offset and the next offset a consumer must read (0 when unknown)."""
    pairs = log.select("topic", "partition").distinct()
    hw = high_water(ledger, as_of)
    out = pairs.join(hw, ["topic", "partition"], "left")
    return out.select(
        "topic",
        "partition",
        "last_offset",
        F.coalesce(F.col("last_offset") + 1, F.lit(0).cast("bigint")).alias("next_offset"),
        F.coalesce("ledger_rows", F.lit(0).cast("bigint")).alias("ledger_rows"),
    )


def unread_messages(log: DataFrame, ledger: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Messages beyond their pair's ledger position (all of a pair without ledger rows).

    The position table is one row per topic partition, small enough
    for Spark to send to the log scan, so the log is not shuffled.
    """
    hw = high_water(ledger, as_of).select("topic", "partition", F.col("last_offset").alias("_pos"))
    joined = log.join(hw, ["topic", "partition"], "left")
    return joined.where(F.col("_pos").isNull() | (F.col("offset") > F.col("_pos"))).drop("_pos")


def resume_replay(log: DataFrame, ledger: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Positions as of an earlier moment and how many messages a restart from there reads."""
    pos = resume_positions(log, ledger, as_of)
    unread = unread_messages(log, ledger, as_of).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("replay")
    )
    return pos.join(unread, ["topic", "partition"], "left").select(
        "topic", "partition", "last_offset", "next_offset", F.coalesce("replay", F.lit(0).cast("bigint")).alias("replay")
    )


def bounded_runs(log: DataFrame, ledger: DataFrame, most: int, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """All unread messages cut into consumer runs of at most ``most`` messages per topic partition.

    One row per run and partition it reads from, with the range of offsets it
    covers.  A run starts right behind the one before it, the first behind the
    ledger's position (at 0 without one).
    """
    pair = ["topic", "partition"]
    unread = unread_messages(log.select(*pair, "offset"), ledger)
    numbered = bucketed_rank(unread, pair, F.floor(F.col("offset") / bucket_size), [F.col("offset")], name="_place")
    runs = numbered.groupBy((F.floor(F.col("_place") / most) + 1).cast("int").alias("run_no"), *pair).agg(
        F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages")
    )
    positions = high_water(ledger).select(*pair, F.col("last_offset").alias("_pos"))
    before = F.lag("last_offset").over(Window.partitionBy(*pair).orderBy("run_no"))
    return runs.join(positions, pair, "left").select(
        "run_no", *pair, (F.coalesce(before, "_pos", F.lit(-1)) + 1).alias("start_offset"), "last_offset", "messages"
    )


def messages_of_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """The messages that ``runs`` read, with the other columns of their run.

    ``runs`` has rows as from :func:`bounded_runs`.  Each topic partition's offsets
    are cut into buckets, and a message is compared only with the runs that reach
    into its bucket, so the log isn't shuffled.
    """
    pair = ["topic", "partition"]
    spans = runs.groupBy(*pair).agg(F.min("start_offset").alias("_first"), F.max("last_offset").alias("_last"), F.count(F.lit(1)).alias("_runs"))
    spans = spans.withColumn("_width", F.ceil((F.col("_last") - F.col("_first") + 1) / F.col("_runs")))
    bucket = lambda offset: F.floor((F.col(offset) - F.col("_first")) / F.col("_width"))
    reached = runs.join(spans, pair).withColumn("_bucket", F.explode(F.sequence(bucket("start_offset"), bucket("last_offset"))))
    reached = reached.drop("_first", "_last", "_runs", "_width", "messages")
    unread = log.join(F.broadcast(spans), pair).where(F.col("offset").between(F.col("_first"), F.col("_last")))
    found = unread.withColumn("_bucket", bucket("offset")).join(F.broadcast(reached), [*pair, "_bucket"])
    return found.where(F.col("offset").between(F.col("start_offset"), F.col("last_offset"))).drop(
        "_bucket", "_first", "_last", "_runs", "_width", "start_offset", "last_offset")


def batch_last_offsets(batch: DataFrame, run_time: dt.datetime | str) -> DataFrame:
    """Ledger rows for one consumer run: per pair read, last offset, message count and run time."""
    return batch.groupBy("topic", "partition").agg(
        F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages")
    ).select(
        F.col("topic").alias("kafka_topic"),
        "partition",
        "last_offset",
        "messages",
        F.lit(utc_instant(run_time)).alias("exec_date"),
    )


def consumer_lag(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far each log partition runs beyond its ledger position."""
    hw = high_water(ledger).select("topic", "partition", F.col("last_offset").alias("position"))
    joined = log.join(hw, ["topic", "partition"], "left")
    unread = F.col("position").isNull() | (F.col("offset") > F.col("position"))
    return joined.groupBy("topic", "partition").agg(
        F.max("position").alias("position"),
        F.max("offset").alias("log_end"),
        F.count(F.when(unread, 1)).alias("unread"),
        F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread_ts"),
    ).select(
        "topic",
        "partition",
        "position",
        "log_end",
        "unread",
        (F.col("log_end") - F.col("position")).alias("lag_offsets"),
        "oldest_unread_ts",
    )


def ledger_compact(ledger: DataFrame) -> DataFrame:
    """One row per pair: high-water offset, earliest time it was recorded, and the number of rows."""
    rows = normalize_ledger(ledger)
    agg = rows.groupBy("topic", "partition").agg(
        F.min(F.struct(F.negative("last_offset").alias("neg"), F.col("exec_date").alias("t"))).alias("best"),
        F.count(F.lit(1)).alias("runs"),
    )
    return agg.select(
        F.col("topic").alias("kafka_topic"),
        "partition",
        F.negative("best.neg").alias("last_offset"),
        F.col("best.t").alias("exec_date"),
        "runs",
    )


def ledger_anomalies(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Ledger rows that lack a partition, rewind, repeat, or point beyond the log's end."""
    rows = ledger.withColumns(
        {
            "_topic": F.when(F.col("partition").isNull(), F.lit(DEFAULT_TOPIC)).otherwise(F.col("kafka_topic")),
            "_part": F.coalesce(F.col("partition"), F.lit(LEGACY_LEDGER_PARTITION)),
        }
    )
    w = Window.partitionBy("_topic", "_part").orderBy("exec_date", "last_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_prior", F.max("last_offset").over(w))
    ends = log.groupBy(F.col("topic").alias("_topic"), F.col("partition").alias("_part")).agg(
        F.max("offset").alias("_log_end")
    )
    rows = rows.join(ends, ["_topic", "_part"], "left")
    kind = (
        F.when(rows["partition"].isNull(), "legacy_partition")
        .when(F.col("last_offset") < F.col("_prior"), "rewind")
        .when(F.col("last_offset") == F.col("_prior"), "repeat")
        .when(F.col("last_offset") > F.coalesce(F.col("_log_end"), F.lit(-1)), "beyond_log")
    )
    out = rows.select("kafka_topic", "partition", "last_offset", "exec_date", kind.alias("kind"))
    return out.where(F.col("kind").isNotNull())


def offset_gaps(log: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Holes in each partition's offset sequence (copies of one position count once)."""
    offsets = log.select("topic", "partition", "offset")
    nxt = bucketed_next(offsets, ["topic", "partition"], "offset", bucket_size, name="_next")
    gaps = nxt.where(F.col("_next") > F.col("offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def batch_offset_summary(log: DataFrame) -> DataFrame:
    """Size, offset range and time range of each UTC day's messages per topic partition."""
    return log.groupBy("topic", "partition", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def producer_retries(log: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Messages repeating the bytes of an earlier message of the same topic partition.

    Messages are told apart by the SHA-256 digests of key and value, so the bytes
    never leave the scan, and only digests that repeat are numbered.
    """
    group = ["topic", "partition", "_key", "_value"]
    digests = log.select("topic", "partition", "offset", F.sha2("key", 256).alias("_key"), F.sha2("value", 256).alias("_value"))
    repeated = digests.groupBy(*group).agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("_n"))
    copies = _null_safe_join(digests, repeated.where(F.col("_n") > 1), group)
    numbered = bucketed_rank(copies, group, F.floor(F.col("offset") / bucket_size), [F.col("offset")], name="copy_no")
    return numbered.where(F.col("copy_no") > 0).select(
        "topic", "partition", F.col("offset").alias("msg_offset"), "first_offset", "copy_no"
    )


def late_timestamps(log: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Messages stamped earlier than some message before them in their partition."""
    prior = bucketed_running_max(
        log.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"], "offset", "timestamp", bucket_size, name="max_prior_ts",
    )
    late = prior.where(F.col("timestamp") < F.col("max_prior_ts"))
    return late.select(
        "topic",
        "partition",
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        "max_prior_ts",
        ((F.unix_micros("max_prior_ts") - F.unix_micros("timestamp")).cast("double") / 1_000_000.0).alias(
            "delay_seconds"
        ),
    )


def topic_compaction(log: DataFrame, topic: str) -> DataFrame:
    """A keyed topic compacted to the last message per key; tombstones and null keys dropped."""
    keyed = log.where((F.col("topic") == topic) & F.col("key").isNotNull())
    last = keyed.groupBy("partition", "key").agg(
        F.max(F.struct(F.col("offset"), F.col("value"), F.col("timestamp"))).alias("m")
    )
    return last.where(F.col("m.value").isNotNull()).select(
        "partition",
        F.col("m.offset").alias("msg_offset"),
        "key",
        F.col("m.value").alias("value"),
        F.col("m.timestamp").alias("ts"),
    )


def skipped_messages(log: DataFrame, ledger: DataFrame, landings: DataFrame) -> DataFrame:
    """The messages up to their pair's ledger position, with ``skipped``: whether bronze never received them.

    ``landings`` has ``topic``, ``partition`` and ``msg_offset`` of the landed
    messages, in any number of copies.
    """
    positions = high_water(ledger).select("topic", "partition", F.col("last_offset").alias("_pos"))
    passed = log.join(positions, ["topic", "partition"]).where(F.col("offset") <= F.col("_pos")).drop("_pos")
    landed = landings.select("topic", "partition", F.col("msg_offset").alias("offset")).distinct()
    return passed.join(landed.withColumn("_landed", F.lit(True)), ["topic", "partition", "offset"], "left").withColumn(
        "skipped", F.col("_landed").isNull()
    ).drop("_landed")


def ledger_gaps(log: DataFrame, ledger: DataFrame, landings: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Unbroken runs of messages that the ledger passed but bronze never received, and when it passed them."""
    pair = ["topic", "partition"]
    passed = skipped_messages(log.select(*pair, "offset"), ledger, landings)
    passed = passed.withColumn("_kept", F.when(~F.col("skipped"), F.col("offset")))
    runs = bucketed_running_max(passed, pair, "offset", "_kept", bucket_size, name="_after").where("skipped")
    holes = runs.groupBy(*pair, "_after").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages")
    ).drop("_after")
    return _with_passing_time(holes, normalize_ledger(ledger), bucket_size)


def _with_passing_time(holes: DataFrame, ledger: DataFrame, bucket_size: int) -> DataFrame:
    """Add ``passed_at``: the earliest time of a ledger row of the pair at or beyond the hole's end.

    Holes and ledger rows are read together from the greatest offset down, a
    bucket of offsets at a time, carrying the earliest time met so far.
    """
    both = holes.unionByName(ledger, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("last_offset") / bucket_size))
    pair = ["topic", "partition"]
    beyond = Window.partitionBy(*pair, "_bucket").orderBy(F.col("last_offset").desc())
    local = both.withColumn("_local", F.min("exec_date").over(beyond)).where(F.col("messages").isNotNull())
    later = Window.partitionBy(*pair).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = both.groupBy(*pair, "_bucket").agg(F.min("exec_date").alias("_earliest"))
    per_bucket = per_bucket.select(*pair, "_bucket", F.min("_earliest").over(later).alias("_later"))
    return local.join(per_bucket, [*pair, "_bucket"]).select(
        *pair, "first_offset", "last_offset", "messages", F.least("_local", "_later").alias("passed_at")
    )
