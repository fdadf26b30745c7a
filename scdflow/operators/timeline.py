"""Questions about days: which versions were in force, how the customer base grew, and late batches put right."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date
from scdflow.sources.tables import shuffle_parts
from scdflow.spec import CUSTOMER, DimensionSpec


def ever_open(dim: DataFrame) -> DataFrame:
    """Versions that were in force for a day at least; those inserted already closed never were."""
    return dim.where(F.col("effective_date") < F.col("end_date"))


def base_daily(dim: DataFrame, measure: str = "idade", spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Per calendar day: keys and versions in force, keys in force for the first time, and the mean ``measure``.

    Versions become changes on the day they start and the day they end; sums of
    the changes up to a day give its totals.  Only the last step, over one row a
    day, runs in one task.  An empty dimension gives no rows.
    """
    held = ever_open(dim)
    changes = _key_changes(held, spec).unionByName(_version_changes(held, measure), allowMissingColumns=True)
    names = ["customers", "joined", "versions", "_sum", "_known"]
    per_day = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    ends = dim.agg(F.min("effective_date").alias("first"), F.max("effective_date").alias("last"))
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = calendar.join(per_day, "day", "left").select(
        "day",
        F.coalesce("joined", F.lit(0)).alias("joined"),
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names if n != "joined"],
    )
    mean = F.when(F.col("_known") > 0, F.col("_sum") / F.col("_known")).alias(f"mean_{measure}")
    return daily.select("day", "customers", "joined", "versions", mean)


def _key_changes(held: DataFrame, spec: DimensionSpec) -> DataFrame:
    """+1 where a key comes into force and -1 where it leaves, counting overlapping versions once.

    The window holds one row for each day on which a key's versions start.
    """
    spans = held.groupBy(spec.key, "effective_date").agg(F.max("end_date").alias("end_date"))
    before = Window.partitionBy(spec.key).orderBy("effective_date").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_covered", F.max("end_date").over(before))
    first = F.col("_covered").isNull()
    added = spans.where(first | (F.col("end_date") > F.col("_covered")))
    start = F.struct(F.greatest("effective_date", "_covered").alias("day"), F.lit(1).alias("customers"),
                     first.cast("int").alias("joined"))
    end = F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("customers"), F.lit(0).alias("joined"))
    return added.select(F.inline(F.array(start, end)))


def _version_changes(held: DataFrame, measure: str) -> DataFrame:
    value, known = F.coalesce(F.col(measure), F.lit(0)).cast("long"), F.col(measure).isNotNull().cast("int")
    return held.select(F.inline(F.array(*[
        F.struct(F.col(day).alias("day"), F.lit(sign).alias("versions"), (value * sign).alias("_sum"),
                 (known * sign).alias("_known"))
        for day, sign in (("effective_date", 1), ("end_date", -1))
    ])))


def version_on(asked: DataFrame, dim: DataFrame, day: str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``asked`` with the version of its key in force on its ``day``: ``known`` and the version's columns, else null.

    Of several versions in force the greatest by start, sequence, end and
    attributes is taken.  Each key and day is looked up once, however many rows
    ask for it.
    """
    order = ["effective_date", spec.sequence, "end_date", *spec.attributes, spec.surrogate]
    held = ever_open(dim).select(F.col(spec.key).alias("_key"), F.struct(*order).alias("_version"))
    wanted = asked.select(spec.key, day).distinct()
    in_force = (F.col("_version.effective_date") <= F.col(day)) & (F.col(day) < F.col("_version.end_date"))
    found = wanted.join(held, (F.col(spec.key) == F.col("_key")) & in_force).groupBy(spec.key, day).agg(
        F.max("_version").alias("_version")
    )
    columns = [F.col(f"_version.{c}").alias(c) for c in spec.columns if c not in (spec.key, "is_current")]
    return asked.join(found, [spec.key, day], "left").select(
        *asked.columns, F.col("_version").isNotNull().alias("known"), *columns
    )


def restate(dim: DataFrame, late_day: dt.date | str, true_day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The dimension as if the batch merged on ``late_day`` had been merged on ``true_day``.

    Only keys with a row of the late batch are rebuilt, from all their rows.  A
    batch's winner comes into force when its sequence reaches that of every
    winner before it, and stays until the next such winner.
    """
    late, true = F.lit(as_date(late_day)), F.lit(as_date(true_day))
    keys = dim.where(F.col("effective_date") == late).select(spec.key, F.lit(True).alias("_rebuilt")).distinct()
    rows = dim.join(keys, spec.key, "left").withColumn(
        "_day", F.when(F.col("effective_date") == late, true).otherwise(F.col("effective_date"))
    )
    newest = F.max(F.struct(spec.sequence, "effective_date", "end_date", spec.surrogate)).alias("_winner")
    winners = rows.where("_rebuilt").groupBy(spec.key, "_day").agg(newest)
    by_day = Window.partitionBy(spec.key).orderBy("_day")
    reached = F.max(F.col("_winner")[spec.sequence]).over(by_day)
    opened = winners.withColumn("_reached", reached).where(F.col("_winner")[spec.sequence] == F.col("_reached"))
    opened = opened.select(
        F.col("_winner")[spec.surrogate].alias(spec.surrogate),
        F.coalesce(F.lead("_day").over(by_day), F.lit(spec.open_end)).alias("_until"),
    )
    new = {
        "effective_date": F.col("_day"),
        "end_date": F.coalesce("_until", "_day"),
        "is_current": F.coalesce((F.col("_until") == F.lit(spec.open_end)).cast("int"), F.lit(0)),
    }
    return rows.join(opened, spec.surrogate, "left").select(
        *[F.when(F.col("_rebuilt"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in spec.columns]
    )


def _next_days(days: Column) -> Column:
    """For each registration day, from when on which later one is the next known: ``valid_from``, ``known_from``, ``next``.

    ``days`` are a key's registration days, the latest first, each with the day
    ``since`` when it is known.  The next one moves closer whenever a day in between is
    first heard of, so a later day counts only if it was known before all between.
    """
    def add(found: Column, day: Column) -> Column:
        newer = F.filter(found["ahead"], lambda x: x["since"] > day["since"])
        known = F.filter(found["ahead"], lambda x: x["since"] <= day["since"])
        steps = F.transform(F.concat(newer, F.slice(known, 1, 1)), lambda x: F.struct(
            day["valid_from"].alias("valid_from"), F.greatest(x["since"], day["since"]).alias("known_from"), x["valid_from"].alias("next")))
        ahead = F.concat(F.array(day), F.filter(known, lambda x: x["since"] < day["since"]))
        return F.struct(ahead.alias("ahead"), F.concat(found["steps"], steps).alias("steps"))

    none = F.struct(F.array().cast("array<struct<valid_from:date,since:date>>").alias("ahead"),
                    F.array().cast("array<struct<valid_from:date,known_from:date,next:date>>").alias("steps"))
    return F.aggregate(days, none, add, lambda found: found["steps"])


def bitemporal(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """What was believed on any day about any other day, as rectangles of both.

    Every version counts from its registration day (``valid_from``) to the next one
    known, and is known from its processing day.  Of versions with one registration
    day the latest known one counts.  ``known_from`` to ``known_to`` is the longest run
    of days on which the attributes and ``valid_to`` of a key's registration day stay
    the same; both intervals leave out their last day.

    Work within a key grows with its days, not its versions: one row is kept for each
    registration and processing day.  These rows are then shuffled once more, by key.
    """
    day, open_end = [spec.key, "valid_from"], F.lit(spec.open_end)
    values = F.struct(spec.valid_to, *spec.attributes)
    told = dim.groupBy(spec.key, F.col(spec.sequence).alias("valid_from"), F.col(spec.valid_from).alias("known_from")).agg(F.max(values).alias("told"))
    told = told.repartition(shuffle_parts(dim.sparkSession), spec.key)

    first = told.groupBy(*day).agg(F.min("known_from").alias("since"))
    days = first.groupBy(spec.key).agg(F.collect_list(F.struct("valid_from", "since")).alias("days"))
    heard = days.select(spec.key, F.inline(_next_days(F.sort_array("days", asc=False))))

    so_far = Window.partitionBy(*day).orderBy("known_from")
    steps = told.unionByName(heard, allowMissingColumns=True).groupBy(*day, "known_from").agg(F.max("told").alias("told"), F.min("next").alias("next"))
    steps = steps.withColumns({"told": F.last("told", ignorenulls=True).over(so_far), "valid_to": F.coalesce(F.min("next").over(so_far), open_end)})
    state = F.struct("valid_to", *[F.col(f"told.{c}") for c in spec.attributes])
    steps = steps.withColumn("state", state).withColumn("before", F.lag("state").over(so_far)).where(~F.col("state").eqNullSafe(F.col("before")))
    return steps.select(spec.key, "valid_from", "valid_to", "known_from", F.coalesce(F.lead("known_from").over(so_far), open_end).alias("known_to"),
                        *[F.col(f"told.{c}").alias(c) for c in spec.attributes])
