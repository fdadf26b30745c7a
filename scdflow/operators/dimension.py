"""Reading and auditing a stored type-2 dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date
from scdflow.operators.ordering import bucketed_previous, bucketed_rank, salted_count_distinct
from scdflow.spec import CUSTOMER, DimensionSpec


def current_rows(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows flagged current, whatever their end date."""
    return dim.where(F.col("is_current") == 1).select(*spec.columns)


def as_of(dim: DataFrame, day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Versions in force on ``day``: ``effective_date <= day < end_date`` (half-open, whole days)."""
    x = F.lit(as_date(day))
    rows = dim.where((F.col("effective_date") <= x) & (x < F.col("end_date")))
    return rows.select(
        spec.surrogate, spec.key, *spec.attributes, spec.sequence, "effective_date", "end_date"
    )


def history(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Each key's versions in order, numbered from 1, with the days each was in force.

    Versions are numbered per key by (effective_date, end_date, sequence,
    surrogate key).  A hot key's rows are numbered per bucket of that order
    (the three dates and the surrogate key's first two characters) and offset
    by the counts of earlier buckets, so no single task sorts a whole hot key
    or even a whole day of it.
    """
    order = [F.col("effective_date"), F.col("end_date"), F.col(spec.sequence), F.col(spec.surrogate)]
    bucket = F.struct(
        F.col("effective_date"), F.col("end_date"), F.col(spec.sequence), F.substring(spec.surrogate, 1, 2)
    )
    ranked = bucketed_rank(dim, [spec.key], bucket, order, name="_rank")
    open_end = F.col("end_date") == F.lit(spec.open_end)
    return ranked.select(
        spec.key,
        (F.col("_rank") + 1).cast("int").alias("version_no"),
        spec.surrogate,
        *spec.attributes,
        spec.sequence,
        "effective_date",
        "end_date",
        "is_current",
        F.when(~open_end, F.datediff("end_date", "effective_date")).cast("int").alias("days_in_force"),
    )


def integrity_check(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per (key, broken rule) with the number of rows involved.

    Overlaps are found without pairing rows: ordered by start, a non-empty
    interval overlaps an earlier one when the earlier rows' greatest end passes
    its start, and a later one when the later rows' least start is before its end.
    """
    k = spec.key
    open_end = F.lit(spec.open_end)
    per_key = dim.groupBy(k).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_current") == 1, 1)).alias("cur"),
        F.count(F.when((F.col("end_date") == open_end) & (F.col("is_current") == 0), 1)).alias("open_not_current"),
        F.count(F.when((F.col("is_current") == 1) & (F.col("end_date") != open_end), 1)).alias("closed_current"),
        F.count(F.when(F.col("end_date") < F.col("effective_date"), 1)).alias("inverted"),
    )
    rules = F.array(
        F.when(F.col("cur") == 0, F.struct(F.lit("no_current").alias("rule"), F.col("n").alias("rows"))),
        F.when(F.col("cur") > 1, F.struct(F.lit("many_current").alias("rule"), F.col("cur").alias("rows"))),
        F.when(
            F.col("open_not_current") > 0,
            F.struct(F.lit("open_not_current").alias("rule"), F.col("open_not_current").alias("rows")),
        ),
        F.when(
            F.col("closed_current") > 0,
            F.struct(F.lit("closed_current").alias("rule"), F.col("closed_current").alias("rows")),
        ),
        F.when(F.col("inverted") > 0, F.struct(F.lit("inverted").alias("rule"), F.col("inverted").alias("rows"))),
    )
    simple = per_key.select(k, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r")).select(
        k, "r.rule", F.col("r.rows").cast("bigint").alias("rows")
    )

    spans = dim.where(F.col("end_date") > F.col("effective_date")).select(
        k, spec.surrogate, "effective_date", "end_date"
    )
    by_start = Window.partitionBy(k).orderBy("effective_date", "end_date", spec.surrogate)
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    flagged = spans.withColumns(
        {
            "_prev_end": F.max("end_date").over(before),
            "_next_start": F.lead("effective_date").over(by_start),
        }
    ).withColumn(
        "_hit",
        F.coalesce(F.col("_prev_end") > F.col("effective_date"), F.lit(False))
        | F.coalesce(F.col("_next_start") < F.col("end_date"), F.lit(False)),
    )
    overlap = (
        flagged.where("_hit")
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(k, F.lit("overlap").alias("rule"), "rows")
    )
    return simple.unionByName(overlap)


def rerun_duplicates(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Groups of rows equal in every column but the surrogate key (nulls equal)."""
    others = [c for c in spec.columns if c != spec.surrogate]
    groups = dim.groupBy(*others).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(spec.surrogate).alias("keep_key"),
        F.array_sort(F.collect_list(spec.surrogate)).alias("_keys"),
    )
    dupes = groups.where(F.col("copies") > 1)
    return dupes.select(
        spec.key, *spec.attributes, spec.sequence, "effective_date", "end_date", "is_current",
        "copies", "keep_key", F.slice("_keys", 2, F.size("_keys")).alias("drop_keys"),
    )


def dedupe_reruns(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per group of otherwise-equal rows: the one with the least surrogate key."""
    others = [c for c in spec.columns if c != spec.surrogate]
    kept = dim.groupBy(*others).agg(F.min(spec.surrogate).alias(spec.surrogate))
    return kept.select(*spec.columns)


def top_versioned_keys(dim: DataFrame, k: int = 20, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The ``k`` keys with the most stored versions, ties by key, ranked 1 to ``k``."""
    per_key = dim.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current") == 1, 1)).alias("current_rows"),
        F.min("effective_date").alias("first_day"),
        F.max("effective_date").alias("last_day"),
    )
    total = dim.agg(F.count(F.lit(1)))
    top = per_key.orderBy(F.col("versions").desc(), F.col(spec.key).asc()).limit(k)
    return number_top(top.select(spec.key, *[c for c in top.columns if c != spec.key]), total, "versions").select(
        "rank", spec.key, "versions", "current_rows", "first_day", "last_day", "share"
    )


def number_top(top: DataFrame, total: DataFrame, measure: str) -> DataFrame:
    """Rank the (at most ``k``) rows of a top-k result and add their share of ``total``.

    Rows are ranked by ``measure`` descending, then by the first column
    ascending.  The top-k rows are gathered into one sorted array, a step
    bounded by ``k``; the total is a scalar subquery.
    """
    fields = top.columns
    packed = top.select(F.struct(*[F.col(c) for c in fields]).alias("r"))
    gathered = packed.agg(F.collect_list("r").alias("rs"))
    ordered = gathered.select(
        F.array_sort(
            "rs",
            lambda a, b: F.when(a[measure] > b[measure], -1)
            .when(a[measure] < b[measure], 1)
            .when(a[fields[0]] < b[fields[0]], -1)
            .when(a[fields[0]] > b[fields[0]], 1)
            .otherwise(0),
        ).alias("rs")
    )
    numbered = ordered.select(F.posexplode("rs").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), "r.*"
    )
    return numbered.withColumn("share", F.col(measure) / total.scalar())


def daily_changes(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Per processing day: versions inserted (open or already closed) and stored versions closed."""
    open_end = F.lit(spec.open_end)
    inserted = dim.groupBy(F.col("effective_date").alias("day")).agg(
        F.count(F.lit(1)).alias("inserted"),
        F.count(F.when(F.col("end_date") == open_end, 1)).alias("inserted_open"),
        F.count(F.when(F.col("end_date") == F.col("effective_date"), 1)).alias("inserted_closed"),
    ).join(
        salted_count_distinct(
            dim.select(F.col("effective_date").alias("day"), spec.key).where(F.col(spec.key).isNotNull()),
            ["day"], [spec.key], "emails",
        ),
        "day",
        "left",
    )
    closed = (
        dim.where(F.col("end_date") != open_end)
        .groupBy(F.col("end_date").alias("day"))
        .agg(F.count(F.when(F.col("effective_date") < F.col("end_date"), 1)).alias("closed_later"))
    )
    both = inserted.join(closed, "day", "full")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "day",
        F.coalesce("inserted", zero).alias("inserted"),
        F.coalesce("inserted_open", zero).alias("inserted_open"),
        F.coalesce("inserted_closed", zero).alias("inserted_closed"),
        F.coalesce("closed_later", zero).alias("closed_later"),
        F.coalesce("emails", zero).alias("emails"),
    )


def attribute_changes(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """For consecutive ever-open versions of a key, which attributes really changed.

    Only rows that were ever open (``end_date > effective_date``) take part.  A
    key's versions are taken a month at a time, so one with very many doesn't
    fill a task.
    """
    rows = dim.where(F.col("end_date") > F.col("effective_date"))
    order = ["effective_date", spec.sequence, spec.surrogate]
    prev = bucketed_previous(rows, [spec.key], F.trunc("effective_date", "month"), order, list(spec.attributes), "_prev")
    prev = prev.where(F.col("_prev").isNotNull()).withColumn("prev_key", F.col("_prev")[spec.surrogate])
    changed = {f"{a}_changed": ~F.col(a).eqNullSafe(F.col("_prev")[a]) for a in spec.attributes}
    out = prev.withColumns(changed)
    unchanged = ~(F.col(f"{spec.attributes[0]}_changed"))
    for a in spec.attributes[1:]:
        unchanged = unchanged & ~F.col(f"{a}_changed")
    return out.select(
        spec.key,
        spec.surrogate,
        "prev_key",
        "effective_date",
        *changed.keys(),
        unchanged.alias("unchanged"),
        (F.col(spec.sequence) < F.col("_prev")[spec.sequence]).alias("date_moved_back"),
    )
