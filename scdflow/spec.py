"""Dimension description shared by every operator.

The customer dimension is one instance of :class:`DimensionSpec`; operators take
the spec as a parameter instead of hard-coding column names.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Open-ended validity: day 65,535 after the epoch, the largest date of the
# warehouse the dimension was first kept in.
OPEN_END = dt.date(2149, 6, 6)

# Topic carrying fresh registrations, and the one that legacy ledger rows
# without a partition refer to (partition 0 of it).
DEFAULT_TOPIC = "crm.clientes.cadastro"
LEGACY_LEDGER_PARTITION = 0


@dataclass(frozen=True)
class DimensionSpec:
    """Names the columns a type-2 dimension is built from.

    ``key`` is the business key (compared exactly), ``sequence`` the business
    date that decides which version is current, ``attributes`` the payload
    columns, and ``tiebreak`` the message-position columns that order records
    sharing key and sequence (greater wins, in the order given).
    """

    key: str = "email"
    sequence: str = "data_cadastro"
    attributes: tuple[str, ...] = ("nome", "sobrenome", "idade")
    tiebreak: tuple[str, ...] = ("msg_offset", "partition", "topic")
    surrogate: str = "surrogate_key"
    open_end: dt.date = OPEN_END

    #: Types of the key and the attributes that aren't text, and of a sequence that isn't a date.
    types: tuple[tuple[str, T.DataType], ...] = (("idade", T.IntegerType()),)

    #: Columns that tell from when to when a version holds and whether it is the current one.
    valid_from: str = "effective_date"
    valid_to: str = "end_date"
    flag: str = "is_current"

    @property
    def schema(self) -> T.StructType:
        """The dimension's stored schema."""
        dates = (self.sequence, self.valid_from, self.valid_to)
        known = {c: T.DateType() for c in dates} | {self.flag: T.IntegerType()} | dict(self.types)
        return T.StructType([T.StructField(c, known.get(c, T.StringType())) for c in self.columns])

    @property
    def columns(self) -> list[str]:
        """Stored column order of the dimension."""
        return [
            self.surrogate,
            *self.attributes,
            self.key,
            self.sequence,
            self.valid_from,
            self.valid_to,
            self.flag,
        ]


CUSTOMER = DimensionSpec()

PROSPECT = DimensionSpec(
    sequence="captured_at",
    attributes=("prospect_id", "nome", "sobrenome", "idade"),
    surrogate="version_key",
    types=(("prospect_id", T.LongType()), ("idade", T.IntegerType()), ("captured_at", T.TimestampType())),
    valid_from="valid_from",
    valid_to="valid_to",
    flag="active",
)

DIM_SCHEMA = CUSTOMER.schema

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("exec_date", T.TimestampType()),
    ]
)

# Columns of a message log as a log source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
