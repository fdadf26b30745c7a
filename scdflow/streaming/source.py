"""The message log as a stream, resumed from the offset ledger's positions.

Against a broker the log is ``format("kafka")`` and the ledger's positions become
``startingOffsets``.  Offline it is a Parquet table with the log's columns, and
messages at or below their pair's position are left out.  Start positions are
saved beside the checkpoint when a stream first starts: from then on the
checkpoint alone decides what a restart reads, however far the stream itself has
moved the ledger since.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.operators.offsets import high_water
from scdflow.sources.storage import is_folder, read_text, write_text
from scdflow.sources.tables import create_ledger_if_absent
from scdflow.spec import TOPIC_SCHEMA

#: Most files or messages that one micro-batch takes from the log.
FILES_PER_BATCH = 1000
OFFSETS_PER_BATCH = 10_000_000


def read_log_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The log as a streaming DataFrame with a log source's columns.

    A Parquet log is a folder of part files or a single file; a single file is
    picked out of its parent folder, which may hold other tables.
    """
    if fmt == "kafka":
        return spark.readStream.format(fmt).options(**{"maxOffsetsPerTrigger": str(OFFSETS_PER_BATCH), **(options or {})}).load()
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if not is_folder(spark, path):
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.options(**(options or {})).load(path)


def start_positions(spark: SparkSession, ledger_path: str, checkpoint: str) -> dict[str, dict[str, int]]:
    """The last consumed offset by topic and partition when the stream using ``checkpoint`` first started.

    One number for each topic partition, so their size doesn't depend on the log's.
    """
    path = f"{checkpoint.rstrip('/')}-start.json"
    saved = read_text(spark, path)
    if saved is None:
        create_ledger_if_absent(spark, ledger_path)
        found: dict[str, dict[str, int]] = {}
        for row in high_water(spark.read.parquet(ledger_path)).collect():
            found.setdefault(row["topic"], {})[str(row["partition"])] = int(row["last_offset"])
        saved = json.dumps(found) if write_text(spark, path, json.dumps(found)) else read_text(spark, path)
    return json.loads(saved)


def beyond_positions(stream: DataFrame, positions: dict[str, dict[str, int]]) -> DataFrame:
    """Messages past their pair's start position (all messages of pairs without one)."""
    rows = [(topic, int(partition), last) for topic, pairs in positions.items() for partition, last in pairs.items()]
    pos = stream.sparkSession.createDataFrame(rows, "topic string, partition int, _pos bigint")
    joined = stream.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("_pos").isNull() | (F.col("offset") > F.col("_pos"))).drop("_pos")


def kafka_starting_offsets(positions: dict[str, dict[str, int]], partitions: dict[str, list[int]] | None = None) -> str:
    """``startingOffsets`` for the Kafka source: after each position, and from the earliest offset (-2) for other ``partitions``."""
    found = {topic: {str(p): -2 for p in numbers} for topic, numbers in (partitions or {}).items()}
    for topic, pairs in positions.items():
        found.setdefault(topic, {}).update({p: last + 1 for p, last in pairs.items()})
    return json.dumps(found)


def kafka_start_options(spark: SparkSession, options: dict[str, str], positions: dict[str, dict[str, int]]) -> dict[str, str]:
    """``options`` with the start positions in them.

    The Kafka source wants an offset for every partition it subscribes to, so the
    topics' partitions are listed from a batch read's earliest messages unless
    ``assign`` names them.
    """
    if not positions or "startingOffsets" in options:
        return {"startingOffsets": "earliest", **options}
    if "assign" in options:
        partitions = json.loads(options["assign"])
    else:
        known = spark.read.format("kafka").options(**options).load().select("topic", "partition").distinct().collect()
        partitions = {}
        for row in known:
            partitions.setdefault(row["topic"], []).append(row["partition"])
    wanted = {topic: pairs for topic, pairs in positions.items() if topic in partitions}
    return {**options, "startingOffsets": kafka_starting_offsets(wanted, partitions)}


def log_beyond_ledger(spark: SparkSession, source: str | None, ledger_path: str, checkpoint: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """The log as a stream that begins after the ledger's positions and is complete across restarts."""
    positions = start_positions(spark, ledger_path, checkpoint)
    if fmt == "kafka":
        options = kafka_start_options(spark, options or {}, positions)
    return beyond_positions(read_log_stream(spark, source, fmt, options), positions)


def batch_time(spark: SparkSession, checkpoint: str, batch_id: int) -> dt.datetime:
    """When a micro-batch was first attempted; a repeated attempt gets the same time."""
    path = f"{checkpoint.rstrip('/')}-times/{batch_id}"
    saved = read_text(spark, path)
    if saved is None:
        saved = dt.datetime.now(dt.timezone.utc).replace(microsecond=0).isoformat()
        saved = saved if write_text(spark, path, saved) else read_text(spark, path)
    return dt.datetime.fromisoformat(saved)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
