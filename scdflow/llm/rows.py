"""The caller's rows, carried through an operator as one struct.

Only the names ``row`` and those an operator gives its own columns exist while it
works, so columns of the caller can have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carried(docs: DataFrame, columns: list[str] | None = None) -> Column:
    """``columns`` of ``docs`` (all by default) as the struct ``row``."""
    return F.struct(*[docs[f"`{c}`"] for c in columns or docs.columns]).alias("row")


def unpacked(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """The columns of ``row``; each result takes the place of the column with its name, or follows as a new one."""
    names = df.schema["row"].dataType.names
    own = {name.lower(): value for name, value in results.items()}
    new = [value.alias(name) for name, value in results.items() if name.lower() not in {n.lower() for n in names}]
    return df.select(*[own.get(n.lower(), F.col("row").getField(n)).alias(n) for n in names], *new)


def hashed_piece(text: Column, chars: int) -> Column:
    """``chars`` characters of ``text`` from a place that its hash chooses, or all of a shorter text."""
    places = F.greatest(F.length(text) - chars + 1, F.lit(1))
    return F.substr(text, F.pmod(F.xxhash64(text), places).cast("int") + 1, F.lit(chars))
