"""The type-2 merge of change records into a versioned dimension.

Rule, for one business key and one batch processed on day ``D`` (the batch's
*winner* is its record with the greatest sequence value, ties broken by the
greater offset, then partition, then topic):

* every record of the batch becomes a new version with ``effective_date = D``;
* the winner is open (``end_date`` = the open end, ``is_current = 1``) unless a
  row current at the batch's start has a later sequence value; then, like every
  other record of the batch, it is inserted already closed (``end_date = D``);
* every current row whose sequence value is on or before the winner's is closed
  on ``D``; nothing else stored ever changes.

Attributes are never compared, so an identical resend still supersedes, and a
late record never re-cuts stored intervals.

Two evaluation strategies give the same dimension:

* :func:`merge_batch` applies one batch to a stored dimension (used by the
  incremental and streaming jobs, one write per batch);
* :func:`replay` applies any number of daily batches in one plan, and
  :func:`merge_changes` tells what each of them changes.  Because the greatest
  sequence value among current rows only ever grows, a winner is accepted exactly
  when it reaches the running maximum of the earlier winners and the stored current
  rows, and a current row closes on the first later batch whose winner reaches it.
  Both are window steps keyed by the business key, so a whole backfill costs a few
  shuffles instead of one job chain per day.

Neither strategy funnels a key's records into one task: winners come from a
partial (map-side) aggregation and new rows are flagged by joining on the
message position, which is unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date, utc_date
from scdflow.functions.keys import message_key
from scdflow.operators.ordering import bucketed_rank
from scdflow.spec import CUSTOMER, DIM_SCHEMA, DimensionSpec


def stamp_validity(df: DataFrame, day: dt.date | Column, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Stamp new versions as opened on ``day``: open end date and current."""
    day_col = day if isinstance(day, Column) else F.lit(as_date(day))
    return df.withColumns(
        {spec.valid_from: day_col, spec.valid_to: F.lit(spec.open_end), spec.flag: F.lit(1)}
    )


def filter_current(dim: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The current versions of a dimension."""
    return dim.where(F.col(spec.flag) == 1)


def with_batch_day(records: DataFrame, ts: str = "ts") -> DataFrame:
    """Tag records with their batch: the UTC date of the message timestamp."""
    return records.withColumn("batch_day", utc_date(ts))


def _order_struct(spec: DimensionSpec) -> Column:
    return F.struct(F.col(spec.sequence).alias("seq"), *[F.col(c).alias(f"t_{c}") for c in spec.tiebreak])


def batch_winners(batch: DataFrame, by: tuple[str, ...] = (), spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The winning record per key (and per ``by`` group): greatest sequence, then tie-breakers.

    A ``max`` of a struct is a partial aggregation, so a hot key is reduced on
    the map side before the shuffle.
    """
    w = batch.groupBy(*by, spec.key).agg(F.max(_order_struct(spec)).alias("w"))
    return w.select(
        *by,
        spec.key,
        F.col("w.seq").alias("w_seq"),
        *[F.col(f"w.t_{c}").alias(f"w_{c}") for c in spec.tiebreak],
    )


# Offsets per bucket when numbering a hot key's records within a batch.
RANK_OFFSET_BUCKET = 10_000


def rank_versions(records: DataFrame, by: tuple[str, ...] = ("batch_day",), spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Number each group's records per key from 0, newest first, with no shared numbers.

    A hot key's records are numbered per bucket of the order (sequence value,
    then offset range) and shifted by the sizes of newer buckets, so no task
    sorts all of a hot key's records of a batch.
    """
    order = [F.col(spec.sequence).desc()] + [F.col(c).desc() for c in spec.tiebreak]
    bucket = F.struct(F.col(spec.sequence), F.floor(F.col(spec.tiebreak[0]) / RANK_OFFSET_BUCKET))
    ranked = bucketed_rank(records, [*by, spec.key], bucket, order, bucket_descending=True, name="version_rank")
    return ranked.withColumn("is_latest", F.col("version_rank") == 0)


def _new_versions(batch: DataFrame, status: DataFrame, day: Column, spec: DimensionSpec) -> DataFrame:
    """Every batch record as a version; ``status`` flags winners by message position."""
    pos = [c for c in spec.tiebreak]
    flagged = batch.join(status, pos, "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    end = F.when(accepted, F.coalesce(F.col("closed_on"), F.lit(spec.open_end))).otherwise(day)
    return flagged.select(
        message_key("topic", "partition", "msg_offset").alias(spec.surrogate),
        *spec.attributes[:2],
        *spec.attributes[2:],
        spec.key,
        spec.sequence,
        day.alias(spec.valid_from),
        end.alias(spec.valid_to),
        F.when(accepted & F.col("closed_on").isNull(), 1).otherwise(0).alias(spec.flag),
    ).select(*spec.columns)


def merge_batch(dim: DataFrame, batch: DataFrame, day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The whole dimension after merging one batch processed on ``day``.

    ``batch`` holds valid records with ``topic``, ``partition``, ``msg_offset``,
    the attributes, key and sequence.  Closed history passes through untouched;
    only current rows are joined, one winner per key.
    """
    day_lit = F.lit(as_date(day))
    current = filter_current(dim, spec)
    history = dim.where(F.col(spec.flag) != 1)
    winners = batch_winners(batch, spec=spec)
    cur_max = current.groupBy(spec.key).agg(F.max(spec.sequence).alias("cur_max"))
    status = winners.join(cur_max, spec.key, "left").select(
        *[F.col(f"w_{c}").alias(c) for c in spec.tiebreak],
        (F.col("cur_max").isNull() | (F.col("w_seq") >= F.col("cur_max"))).alias("accepted"),
        F.lit(None).cast("date").alias("closed_on"),
    )
    new_rows = _new_versions(batch, status, day_lit, spec)
    closes = current.join(winners.select(spec.key, "w_seq"), spec.key, "left")
    superseded = F.coalesce(F.col("w_seq") >= F.col(spec.sequence), F.lit(False))
    updated = closes.withColumns(
        {
            spec.valid_to: F.when(superseded, day_lit).otherwise(F.col(spec.valid_to)),
            spec.flag: F.when(superseded, 0).otherwise(F.col(spec.flag)),
        }
    ).select(*spec.columns)
    return history.select(*spec.columns).unionByName(updated).unionByName(new_rows)


def initial_load(batch: DataFrame, day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """First batch into an empty dimension: the newest record per key is current."""
    empty = batch.sparkSession.createDataFrame([], DIM_SCHEMA)
    return merge_batch(empty, batch, day, spec)


def version_timeline(dim: DataFrame, records: DataFrame, spec: DimensionSpec = CUSTOMER,
                     order: str = "batch_day") -> DataFrame:
    """Each key's batch winners beside its stored current rows, and the day on which each is closed.

    Batches are ordered by ``order`` (the processing day itself for daily
    batches) and processed on ``batch_day``, which must not decrease along
    ``order``.  A winner has the greatest sequence value ``w_seq`` of its batch;
    ``bar`` is the greatest one among rows current at the batch's start, and the
    winner is ``accepted`` as current when it reaches it.  Stored rows have their
    surrogate key in ``stored`` and no batch.  ``closed_on`` is the day of the
    first later batch whose winner reaches the row, null while it stays current.
    Stored rows of keys without a record are left out.
    """
    by = ("batch_day",) if order == "batch_day" else (order, "batch_day")
    winners = batch_winners(records, by=by, spec=spec)
    stored = filter_current(dim, spec).join(winners.select(spec.key).distinct(), spec.key, "left_semi").select(
        spec.key, F.col(spec.sequence).alias("w_seq"), F.col(spec.surrogate).alias("stored"))
    rows = winners.withColumn("stored", F.lit(None).cast("string")).unionByName(stored, allowMissingColumns=True)
    before = Window.partitionBy(spec.key).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    newest_first = Window.partitionBy(spec.key).orderBy(F.desc("w_seq"))  # with all rows of the same sequence value
    first_to_reach = F.min(F.when(F.col("stored").isNull(), F.struct(F.col(order).alias("o"), "batch_day"))).over(newest_first)
    rows = rows.withColumns({"bar": F.max("w_seq").over(before), "_first": first_to_reach})
    accepted = F.col("stored").isNull() & (F.col("bar").isNull() | (F.col("w_seq") >= F.col("bar")))
    rows = rows.withColumn("accepted", accepted)
    next_accepted = F.lead("batch_day").over(Window.partitionBy(spec.key, "accepted").orderBy(order))
    closed_on = F.when(F.col("stored").isNotNull(), F.col("_first.batch_day")).when(F.col("accepted"), next_accepted)
    return rows.withColumn("closed_on", closed_on).drop("_first")


def _accepted(timeline: DataFrame, closed_on: Column, spec: DimensionSpec) -> DataFrame:
    """Message positions of the accepted winners, as :func:`_new_versions` takes them."""
    position = [F.col(f"w_{c}").alias(c) for c in spec.tiebreak]
    return timeline.where("accepted").select(*position, "accepted", closed_on.alias("closed_on"))


def replay(dim: DataFrame, records: DataFrame, spec: DimensionSpec = CUSTOMER, order: str | None = None) -> DataFrame:
    """The dimension after merging every batch of ``records`` in batch order.

    By default ``records`` are valid change records with ``ts`` and batch ``D``
    holds those whose timestamp has UTC date ``D``.  With ``order``, records
    already carry ``batch_day`` and the batch ordering column ``order`` (for
    example one batch per landed object).  Equivalent to folding
    :func:`merge_batch` over the batches, computed in one plan.
    """
    batches = with_batch_day(records) if order is None else records
    timeline = version_timeline(dim, batches, spec, order or "batch_day")
    new_rows = _new_versions(batches, _accepted(timeline, F.col("closed_on"), spec), F.col("batch_day"), spec)
    closes = timeline.where("stored is not null and closed_on is not null").select(
        F.col("stored").alias(spec.surrogate), F.col("closed_on").alias(spec.valid_to))
    return with_close_outs(dim, closes, spec).unionByName(new_rows)


def with_close_outs(dim: DataFrame, closes: DataFrame, spec: DimensionSpec = CUSTOMER, parts: int | None = None) -> DataFrame:
    """``dim`` with the current rows named in ``closes`` (surrogate key, end date) closed; a row named twice keeps the first day.

    Both are dealt into ``parts`` by surrogate key, or as Spark sees fit.
    """
    current, closes = filter_current(dim, spec), closes.select(F.col(spec.surrogate).alias("_key"), spec.valid_to)
    if parts:
        current, closes = current.repartition(parts, spec.surrogate), closes.repartition(parts, "_key")
    days = closes.groupBy("_key").agg(F.min(spec.valid_to).alias("_day"))
    current = current.join(days, F.col(spec.surrogate) == F.col("_key"), "left").withColumns({
        spec.valid_to: F.coalesce("_day", spec.valid_to), spec.flag: F.when(F.col("_day").isNull(), F.col(spec.flag)).otherwise(0)})
    return dim.where(F.col(spec.flag) != 1).select(*spec.columns).unionByName(current.select(*spec.columns))


def merge_changes(dim: DataFrame, batches: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """What merging each daily batch changes: one row for each version it adds and for each row it closes.

    ``batches`` are valid records with their ``batch_day``.  ``change`` is ``open``
    or ``history`` for a new version, as it is when its own batch ends, and ``close``
    for a row that was current before: stored ones, or ones that an earlier of the
    batches opened.  Close-outs hold the surrogate key and the end date alone.
    """
    timeline = version_timeline(dim, batches, spec)
    added = _new_versions(batches, _accepted(timeline, F.lit(None).cast("date"), spec), F.col("batch_day"), spec)
    added = added.withColumns({"batch_day": F.col(spec.valid_from), "change": F.when(F.col(spec.flag) == 1, "open").otherwise("history")})
    closed = timeline.where("closed_on is not null").select(
        F.coalesce("stored", message_key("w_topic", "w_partition", "w_msg_offset")).alias(spec.surrogate),
        F.col("closed_on").alias(spec.valid_to), F.col("closed_on").alias("batch_day"), F.lit("close").alias("change"))
    return added.unionByName(closed, allowMissingColumns=True)


def net_changes(dim: DataFrame, records: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """What a copy of ``dim`` lacks after all daily batches: stored rows to ``close`` and versions to ``insert``, each as it ends up."""
    batches = with_batch_day(records)
    timeline = version_timeline(dim, batches, spec)
    inserts = _new_versions(batches, _accepted(timeline, F.col("closed_on"), spec), F.col("batch_day"), spec)
    closes = timeline.where("stored is not null and closed_on is not null").select(F.col("stored").alias(spec.surrogate), "closed_on")
    closed = filter_current(dim, spec).join(closes, spec.surrogate).withColumns({spec.valid_to: F.col("closed_on"), spec.flag: F.lit(0)})
    return closed.select(F.lit("close").alias("action"), *spec.columns).unionByName(inserts.select(F.lit("insert").alias("action"), *spec.columns))


def superseded_rows(dim: DataFrame, batch: DataFrame, day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Stored current rows that the batch closes, with the record superseding each."""
    winners = batch_winners(batch, spec=spec)
    current = filter_current(dim, spec)
    joined = current.join(winners, spec.key, "inner").where(F.col("w_seq") >= F.col(spec.sequence))
    return joined.select(
        spec.surrogate,
        spec.key,
        F.col(spec.sequence).alias(f"stored_{spec.sequence}"),
        spec.valid_from,
        F.lit(as_date(day)).alias(spec.valid_to),
        F.lit(0).alias(spec.flag),
        *[F.col(f"w_{c}").alias(c) for c in reversed(spec.tiebreak)],
        F.col("w_seq").alias(spec.sequence),
    )


def close_out(dim: DataFrame, closeouts: DataFrame, day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Rows named by surrogate key in ``closeouts``, closed on ``day``; a key named twice changes once."""
    keys = closeouts.select(spec.surrogate).distinct()
    return (
        dim.join(keys, spec.surrogate, "left_semi")
        .withColumns({spec.valid_to: F.lit(as_date(day)), spec.flag: F.lit(0)})
        .select(*spec.columns)
    )


def change_feed(dim: DataFrame, batch: DataFrame, day: dt.date | str, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """What merging one batch changes: new versions (``insert``) and stored rows it closes (``close``)."""
    day_lit = F.lit(as_date(day))
    winners = batch_winners(batch, spec=spec)
    cur_max = filter_current(dim, spec).groupBy(spec.key).agg(F.max(spec.sequence).alias("cur_max"))
    status = winners.join(cur_max, spec.key, "left").select(
        *[F.col(f"w_{c}").alias(c) for c in spec.tiebreak],
        (F.col("cur_max").isNull() | (F.col("w_seq") >= F.col("cur_max"))).alias("accepted"),
        F.lit(None).cast("date").alias("closed_on"),
    )
    inserts = _new_versions(batch, status, day_lit, spec).select(F.lit("insert").alias("change"), *spec.columns)
    closes = superseded_rows(dim, batch, day, spec).select(spec.surrogate)
    closed = close_out(dim, closes, day, spec).select(F.lit("close").alias("change"), *spec.columns)
    return inserts.unionByName(closed)


def late_arrivals(dim: DataFrame, records: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Batch winners kept only as closed history because a current row was dated later."""
    timeline = version_timeline(dim, with_batch_day(records), spec)
    late = timeline.where("stored is null and not accepted")
    return late.select(
        F.col("w_topic").alias("topic"),
        F.col("w_partition").alias("partition"),
        F.col("w_msg_offset").alias("msg_offset"),
        spec.key,
        F.col("w_seq").alias(spec.sequence),
        F.col("bar").alias(f"current_{spec.sequence}"),
        F.col("batch_day").alias("processing_day"),
        F.datediff(F.col("bar"), F.col("w_seq")).cast("int").alias("days_late"),
    )
