"""Deterministic surrogate keys.

A version created from a log message is keyed by the MD5 digest of
``topic:partition:offset`` laid out like a UUID, so a rerun of the same batch
produces the same keys and a replayed write can be recognised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_layout(hex32: Column) -> Column:
    """Split 32 hexadecimal digits into the 8-4-4-4-12 groups of a UUID."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def message_key(topic: Column | str = "topic", partition: Column | str = "partition",
                offset: Column | str = "msg_offset") -> Column:
    """UUID-shaped key of the message at ``topic:partition:offset``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in (topic, partition, offset)]
    text = F.concat_ws(":", parts[0], parts[1].cast("string"), parts[2].cast("string"))
    return uuid_layout(F.md5(F.encode(text, "UTF-8")))
