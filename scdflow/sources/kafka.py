"""Which offsets to read from Kafka, planned from the offset ledger.

Kafka's source fetches only the offsets it is given, so a scheduled run that names
them reads what is new and not the whole topic.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from scdflow.operators.offsets import high_water
from scdflow.spec import LEDGER_SCHEMA

#: Kafka's names for the oldest and the newest offset that a partition holds.
EARLIEST, LATEST = -2, -1


def range_options(ranges: dict[str, dict[int, tuple[int | None, int | None]]]) -> dict[str, str]:
    """Options for a batch read of ranges of offsets by topic and partition.

    A range has its first and last offset, both included; None stands for the oldest
    and the newest message there is.
    """
    def offsets(pick) -> str:
        return json.dumps({topic: {str(p): pick(*ends) for p, ends in parts.items()} for topic, parts in ranges.items()})

    return {
        "assign": json.dumps({topic: sorted(parts) for topic, parts in ranges.items()}),
        "startingOffsets": offsets(lambda first, _: EARLIEST if first is None else first),
        "endingOffsets": offsets(lambda _, last: LATEST if last is None else last + 1),  # Kafka leaves the end out
    }


def unread_ranges(ledger: DataFrame, partitions: dict[str, list[int]]) -> dict[str, dict[int, tuple[int | None, int | None]]]:
    """What each of ``partitions`` (by topic) holds beyond the ledger's position; all of it where there is none."""
    known = {(row["topic"], row["partition"]): row["last_offset"] + 1 for row in high_water(ledger).collect()}  # one row a partition
    return {topic: {p: (known.get((topic, p)), None) for p in parts} for topic, parts in partitions.items()}


def read_unread(spark: SparkSession, ledger_path: str, partitions: dict[str, list[int]], options: dict[str, str]) -> DataFrame:
    """The unread part of the log as a batch, ready for a scheduled consumer run; ``options`` name the servers."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.read.format("kafka").options(**options, **range_options(unread_ranges(ledger, partitions))).load()
