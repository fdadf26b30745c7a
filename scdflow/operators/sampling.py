"""Deriving change feeds from known customers and prospects.

Draws use seeded hashes of the slot number instead of ``rand()``, so the same
seed gives the same feed whatever the partitioning.  Picking the ``i``-th entry
of a pool needs dense indexes; they are assigned per hash bucket and offset by
the sizes of earlier buckets, never by a window over the whole pool.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date
from scdflow.spec import CUSTOMER, DimensionSpec

# Buckets used to assign dense indexes to a pool; the order of a pool depends on their number.
INDEX_BUCKETS = 4096
_UNIT = float(2**53)


def distinct_current(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Distinct attribute tuples of the current rows (nulls equal, text exact)."""
    return dim.where(F.col("is_current") == 1).select(*spec.attributes, spec.key).distinct()


def one_row_per_key(pool: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One tuple per key: the greatest by the attributes in order, null below any value."""
    best = pool.groupBy(spec.key).agg(F.max(F.struct(*spec.attributes)).alias("t"))
    return best.select(spec.key, *[F.col(f"t.{a}").alias(a) for a in spec.attributes])


def uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A deterministic draw in [0, 1) from a seeded hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / _UNIT


def dense_index(df: DataFrame, order: list[str], name: str = "idx", buckets: int = INDEX_BUCKETS,
                bucket: Column | None = None) -> DataFrame:
    """Number rows 0..n-1 in a deterministic order without a global window.

    Rows are split into buckets, each bucket is numbered by a window
    partitioned by bucket, and the small per-bucket count table supplies each
    bucket's starting position.  With the default hash buckets the numbering is
    a fixed permutation; pass a ``bucket`` column that does not decrease along
    ``order`` to number rows in exactly that order.
    """
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets))
    staged = df.withColumn("_b", bucket)
    local = staged.withColumn("_i", F.row_number().over(Window.partitionBy("_b").orderBy(*order)) - 1)
    sizes = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    out = local.join(starts, "_b")
    return out.withColumn(name, (F.col("_start") + F.col("_i")).cast("bigint")).drop("_b", "_i", "_start")


def id_bucket(col: str, width: int = 1_000_000) -> Column:
    """Range bucket of an integer id, for numbering rows in id order."""
    return F.floor(F.col(col) / width)


def _slots(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).withColumnRenamed("id", "slot")


def _date_draw(seed: int, day: dt.date) -> Column:
    start = dt.date(day.year, 1, 1)
    span = (day - start).days + 1
    offset = F.floor(uniform(seed, "date", F.col("slot")) * span).cast("int")
    return F.date_add(F.lit(start), offset)


def resample_changes(pool: DataFrame, n: int, day: dt.date | str, seed: int, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``n`` draws with replacement from ``pool`` (one row per key), each with a date in the year to ``day``."""
    day = as_date(day)
    spark = pool.sparkSession
    indexed = dense_index(pool, [spec.key], "idx")
    size = pool.agg(F.count(F.lit(1))).scalar()
    slots = _slots(spark, n).where(size > 0).withColumn(
        "idx", F.floor(uniform(seed, "pick", F.col("slot")) * size).cast("bigint")
    )
    drawn = slots.join(indexed, "idx")
    return drawn.select(
        "slot", spec.key, *spec.attributes, _date_draw(seed, day).alias(spec.sequence)
    )


def mix_change_feed(pool: DataFrame, prospects: DataFrame, n: int, p: float, day: dt.date | str, seed: int,
                    spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Fill ``n`` slots: a known customer with probability ``p``, else the next unused prospect.

    Prospects are taken in ``prospect_id`` order; the ``j``-th new slot gets the
    ``j``-th prospect.  New slots are numbered with the same bucketed dense
    index, so nothing is gathered in one task.
    """
    day = as_date(day)
    spark = pool.sparkSession
    indexed = dense_index(pool, [spec.key], "idx")
    size = pool.agg(F.count(F.lit(1))).scalar()
    known = (size > 0) & (uniform(seed, "mix", F.col("slot")) < p)
    slots = _slots(spark, n).withColumn("_known", known).withColumn("_size", size)

    drawn = (
        slots.where("_known")
        .withColumn("idx", F.floor(uniform(seed, "pick", F.col("slot")) * F.col("_size")).cast("bigint"))
        .join(indexed, "idx")
        .select("slot", F.lit("known").alias("source"), spec.key, *spec.attributes)
    )
    new_slots = dense_index(slots.where(~F.col("_known")).select("slot"), ["slot"], "j", bucket=id_bucket("slot"))
    ordered_prospects = dense_index(prospects, ["prospect_id"], "j", bucket=id_bucket("prospect_id"))
    fresh = new_slots.join(ordered_prospects, "j").select(
        "slot", F.lit("new").alias("source"), spec.key, *spec.attributes
    )
    feed = drawn.unionByName(fresh)
    return feed.withColumn(spec.sequence, _date_draw(seed, day)).select(
        "slot", "source", spec.key, *spec.attributes, spec.sequence
    )


def new_prospects(prospects: DataFrame, dim: DataFrame, records: DataFrame) -> DataFrame:
    """Prospects whose exact email is neither in the dimension nor in a valid log record."""
    known = dim.select("email").unionByName(records.select("email")).where(F.col("email").isNotNull()).distinct()
    return prospects.join(known, "email", "left_anti").select(
        "prospect_id", "nome", "sobrenome", "idade", "email", "captured_at"
    )


def prospect_duplicates(prospects: DataFrame) -> DataFrame:
    """Groups of prospects repeating one person and email under different ids."""
    groups = prospects.groupBy("nome", "sobrenome", "idade", "email").agg(
        F.min("prospect_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("prospect_id")).alias("ids"),
        F.min("captured_at").alias("first_captured_at"),
    )
    return groups.where(F.col("copies") > 1).select(
        "first_id", "email", "nome", "sobrenome", "idade", "copies", "ids", "first_captured_at"
    )
