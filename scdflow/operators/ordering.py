"""Skew-tolerant numbering and running maxima within large ordered groups.

A window over a whole group (``row_number`` per key, running ``max`` per log
partition) sorts that group in one task, so a hot key or a large log partition
becomes one straggler.  The helpers here cut each group into buckets along its
sort order, run the window per (group, bucket), and add what earlier buckets
contribute from a small per-bucket table.  Results equal the plain window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def bucketed_rank(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                  bucket_descending: bool = False, name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group under ``order``.

    ``bucket`` must not decrease along ``order`` (or not increase, with
    ``bucket_descending``).  Group columns compare null-safe.
    """
    staged = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    local = staged.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = staged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bucket").desc() if bucket_descending else F.col("_bucket").asc()
    prior_w = Window.partitionBy(*group).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    prior = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(prior_w), F.lit(0)).alias("_before"))
    joined = _null_safe_join(local, prior, [*group, "_bucket"])
    return joined.withColumn(name, (F.col("_local") + F.col("_before")).cast("int")).drop("_bucket", "_local", "_before")


def bucketed_running_max(df: DataFrame, group: list[str], order_col: str, value: str, bucket_size: int,
                         name: str = "max_prior") -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows (by ``order_col``) of the group.

    Buckets are ``order_col // bucket_size``; ``order_col`` must be unique in a group.
    """
    staged = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket_size))
    local_w = Window.partitionBy(*group, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.max(value).over(local_w))
    per_bucket = staged.groupBy(*group, "_bucket").agg(F.max(value).alias("_bmax"))
    prior_w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*group, "_bucket", F.max("_bmax").over(prior_w).alias("_before"))
    joined = local.join(prior, [*group, "_bucket"], "inner")
    return joined.withColumn(name, F.greatest("_local", "_before")).drop("_bucket", "_local", "_before")


def bucketed_next(df: DataFrame, group: list[str], order_col: str, bucket_size: int, name: str = "next") -> DataFrame:
    """Add ``name``: the next greater ``order_col`` value in the group (null for the last row)."""
    staged = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket_size))
    local_w = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    local = staged.withColumn("_local", F.lead(order_col).over(local_w))
    per_bucket = staged.groupBy(*group, "_bucket").agg(F.min(order_col).alias("_bmin"))
    next_w = Window.partitionBy(*group).orderBy("_bucket")
    following = per_bucket.select(*group, "_bucket", F.lead("_bmin").over(next_w).alias("_after"))
    joined = local.join(following, [*group, "_bucket"], "inner")
    return joined.withColumn(name, F.coalesce("_local", "_after")).drop("_bucket", "_local", "_after")


def bucketed_previous(df: DataFrame, group: list[str], bucket: Column, order: list[str], values: list[str],
                      name: str = "previous") -> DataFrame:
    """Add ``name``: the ``order`` and ``values`` columns of the row before, as a struct (null for the first row).

    ``order`` must tell the rows of a group apart and ``bucket`` must not decrease along it.
    """
    staged = df.withColumns({"_bucket": bucket, "_row": F.struct(*order, *values)})
    local = staged.withColumn("_local", F.lag("_row").over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    last = staged.groupBy(*group, "_bucket").agg(F.max("_row").alias("_last"))
    before_w = Window.partitionBy(*group).orderBy("_bucket")
    before = last.select(*group, "_bucket", F.lag("_last").over(before_w).alias("_before"))
    joined = _null_safe_join(local, before, [*group, "_bucket"])
    return joined.withColumn(name, F.coalesce("_local", "_before")).drop("_bucket", "_row", "_local", "_before")


def salted_count_distinct(df: DataFrame, group: list[str], distinct: list[str], name: str,
                          salts: int = 64) -> DataFrame:
    """Exact ``count(DISTINCT distinct...)`` per ``group`` without sending a hot group to one task.

    Distinct values are split into ``salts`` disjoint sets by a hash of the
    values, counted per (group, set), and the per-set counts summed: each
    value lands in exactly one set, so the sum is exact.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in distinct]), F.lit(salts))
    staged = df.select(*group, *distinct, salt.alias("_salt"))
    per_salt = staged.groupBy(*group, "_salt").agg(F.count_distinct(*[F.col(c) for c in distinct]).alias("_n"))
    return per_salt.groupBy(*group).agg(F.sum("_n").cast("bigint").alias(name))
