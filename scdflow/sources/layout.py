"""Ways to lay out a large stored dimension so that jobs read or move only a part of it."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ranks that a column is cut into for a Z-order, as a power of two.
RANK_BITS = 8


def write_bucketed(df: DataFrame, key: str, buckets: int, path: str) -> DataFrame:
    """Write ``df`` in buckets of ``key`` and return it as a table whose joins on ``key`` need no shuffle of it."""
    name = f"bucketed_{uuid.uuid4().hex[:12]}"
    dealt = df.repartition(buckets, key)  # one file a bucket
    dealt.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, schema: T.StructType, key: str, buckets: int, path: str) -> DataFrame:
    """A table that :func:`write_bucketed` left at ``path``, in a session that doesn't know it yet."""
    name = f"bucketed_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def write_with_bloom_filter(df: DataFrame, key: str, distinct: int, path: str) -> None:
    """Write ``df`` with a Bloom filter on ``key`` in every row group, sized for ``distinct`` keys in each.

    A search for a key then skips nearly all row groups that don't hold it, in whatever
    order the rows are.
    """
    writer = df.write.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.option(f"parquet.bloom.filter.expected.ndv#{key}", str(distinct)).parquet(path)


def as_number(column: str, kind: T.DataType) -> Column:
    """A long in about the order of the column's values: a text's first seven bytes, a date's or a number's value."""
    if isinstance(kind, T.StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.encode(F.col(column), "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")
    return F.unix_date(column).cast("long") if isinstance(kind, T.DateType) else F.col(column).cast("long")


def z_order(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """A sort key that keeps rows together which are near each other in all ``columns`` alike.

    Each value becomes its rank among ``2**RANK_BITS`` quantiles, found in one pass, and
    the ranks' bits are interleaved.
    """
    numbers = [as_number(c, df.schema[c].dataType) for c in columns]
    points = [k / (1 << RANK_BITS) for k in range(1, 1 << RANK_BITS)]
    cuts = df.agg(*[F.percentile_approx(n, points).alias(f"c{k}") for k, n in enumerate(numbers)]).first()
    place = F.lit(0).cast("long")
    for at, number in enumerate(numbers):
        bounds = F.array(*[F.lit(b) for b in sorted(set(cuts[at] or []))]).cast("array<long>")
        rank = F.coalesce(F.size(F.filter(bounds, lambda b: b <= number)), F.lit(0)).cast("long")
        bits = [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(numbers) + at) for bit in range(RANK_BITS + 1)]
        place = place + reduce(Column.__add__, bits)
    return place


def write_z_ordered(df: DataFrame, columns: tuple[str, ...], files: int, path: str) -> None:
    """Write ``df`` so that filters on any one of ``columns`` skip most of its ``files``."""
    placed = df.withColumn("_place", z_order(df, columns))
    placed.repartitionByRange(files, "_place").sortWithinPartitions("_place").drop("_place").write.parquet(path)
