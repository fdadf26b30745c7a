"""Jobs that build, merge into and rewrite the versioned customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date, utc_date
from scdflow.functions.keys import message_key
from scdflow.operators import scd2, validation
from scdflow.operators.dimension import dedupe_reruns
from scdflow.plans.bronze_jobs import BRONZE_OBJECT_PATHS_SQL, CLASSIFIED_ELEMENTS_SQL, archive_records, skipped_objects
from scdflow.plans.log_jobs import UNREAD_MESSAGES_SQL, VALID_RECORDS_SQL, classification_sql
from scdflow.plans.store import DimensionStore
from scdflow.sources.storage import fresh_location, is_committed, list_folders
from scdflow.sources.tables import by_folder, create_dimension_if_absent, create_ledger_if_absent, read_table, small_tasks
from scdflow.spec import CUSTOMER, DIM_SCHEMA, LEDGER_SCHEMA, PROSPECT

#: Days whose changes one plan computes when a log is replayed.
DAYS_PER_PLAN = 31


def day_batch(records: DataFrame, day: dt.date | str) -> DataFrame:
    """The records of processing day ``day``: those whose timestamp has that UTC date."""
    return records.where(utc_date("ts") == F.lit(as_date(day)))


def log_extent(log: DataFrame) -> tuple[str, int]:
    """A checksum of how far each topic partition of ``log`` reaches, which changes when messages are added, and the days it spans."""
    ends = log.groupBy("topic", "partition").agg(
        F.max("offset").alias("end"), F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    total, days = ends.agg(F.bit_xor(F.xxhash64("topic", "partition", "end", "n")), F.datediff(F.max("last"), F.min("first"))).first()
    return f"{(total or 0) & (1 << 64) - 1:016x}", (days or 0) + 1


def stage_daily_batches(log: DataFrame, root: str, mode: str = "set_aside") -> str:
    """Validate the log once and write it partitioned by UTC batch day.

    Every message is classified in a single pass.  In ``fail`` mode the first
    invalid message fails the run; in set-aside mode the staged folders keep
    invalid messages with their reason and bytes, and a ``quarantine`` table beside
    them lists them (read from the staging, not re-parsed).  A restart reuses a
    staging that committed, unless the log has grown since.
    """
    extent, days = log_extent(log)
    root = f"{root}/log-{extent}"
    path = f"{root}/records"
    spark = log.sparkSession
    if not is_committed(spark, path):
        classified = validation.classify_messages(log)
        if mode == "fail":
            classified = validation.fail_on_invalid(classified)
        elif mode != "set_aside":
            raise ValueError(f"unknown mode {mode!r}")
        keep_bytes = F.when(F.col("reason").isNotNull(), F.col("value"))
        staged = scd2.with_batch_day(classified).select(
            *validation.RECORD_COLUMNS, keep_bytes.alias("value"), "reason", "batch_day"
        )
        with small_tasks(spark):
            by_folder(staged, days, "msg_offset", "batch_day").write.mode("overwrite").partitionBy("batch_day").parquet(path)
    if mode == "set_aside" and not is_committed(spark, f"{root}/quarantine"):
        validation.quarantine_rows(spark.read.parquet(path)).write.mode("overwrite").parquet(f"{root}/quarantine")
    return path


def staged_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Batch days present in a staged record folder, in order (a folder listing, not a scan)."""
    return sorted(as_date(name.split("=", 1)[1]) for name in list_folders(spark, path) if name.startswith("batch_day="))


def replay_log_by_day(store: DimensionStore, log: DataFrame, workspace: str, mode: str = "set_aside") -> DataFrame:
    """Merge every daily batch of ``log`` into ``store`` in day order, one commit for each day.

    The changes of up to ``DAYS_PER_PLAN`` days come from one plan, which reads only
    rows that are current; a restart continues after the last committed day.
    Messages that a log has gained on days merged before form one further batch,
    processed on the last merged day.
    """
    path = stage_daily_batches(log, workspace, mode)
    days = [day.isoformat() for day in staged_days(store.spark, path)]
    if not days:
        return store.read()
    source = path.rsplit("/", 2)[1]
    schema = store.spark.read.parquet(f"{path}/batch_day={days[0]}").schema.add("batch_day", "date")
    staged = store.spark.read.schema(schema).parquet(path).where("reason is null").select(*validation.RECORD_COLUMNS, "batch_day")

    merged = {c["batch"]: c["source"] for c in store.commits()}
    grown = [day for day in days if merged.get(day, source) != source]
    if grown:
        gained = staged.where(F.col("batch_day").isin([as_date(day) for day in grown])).drop("batch_day")
        known = store.read().select(CUSTOMER.surrogate)
        gained = gained.join(known, message_key() == F.col(CUSTOMER.surrogate), "left_anti")
        if not gained.isEmpty():
            store.merge(f"gained-{source}", gained, max(day for day in days if day in merged), source=source)
    waiting = [day for day in days if day not in merged]
    for at in range(0, len(waiting), DAYS_PER_PLAN):
        span = waiting[at:at + DAYS_PER_PLAN]
        batches = staged.where(F.col("batch_day").isin([as_date(day) for day in span]))
        store.merge_days(batches, {day: day for day in span}, source=source)
    return store.read()


def scd2_merge(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Replay the whole log, one daily batch at a time, into the stored dimension."""
    workspace = workspace or fresh_location(spark, "scd2_merge")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(read_table(spark, tables_dir, "client_dim"))
    return replay_log_by_day(store, read_table(spark, tables_dir, "crm_topic"), workspace)


def scd2_rebuild_from_log(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Rebuild the dimension from the log alone, starting empty; a restart resumes after the last batch."""
    workspace = workspace or fresh_location(spark, "scd2_rebuild")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(None)
    return replay_log_by_day(store, read_table(spark, tables_dir, "crm_topic"), workspace)


def merge_prospects(store: DimensionStore, prospects: DataFrame) -> None:
    """Merge the prospects captured on each UTC day, in day order; a day is merged once."""
    position = [F.lit("prospects").alias("topic"), F.lit(0).alias("partition"), F.col("prospect_id").alias("msg_offset")]
    records = prospects.select(*store.spec.attributes, store.spec.key, store.spec.sequence, *position)
    batches = scd2.with_batch_day(records, store.spec.sequence)
    days = [row[0].isoformat() for row in batches.select("batch_day").distinct().collect()]  # as many as days
    store.merge_days(batches, {day: day for day in days})


def prospect_dimension(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The prospects as a versioned dimension of their own, one daily batch at a time."""
    workspace = workspace or fresh_location(spark, "prospect_dimension")
    store = DimensionStore(spark, f"{workspace}/prospect_dim", PROSPECT)
    store.initialize(None)
    merge_prospects(store, read_table(spark, tables_dir, "prospects"))
    return store.read().select(
        "version_key", "prospect_id", "email", "nome", "sobrenome", "idade", "captured_at", "valid_from", "valid_to", "active")


def scd2_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same final dimension as :func:`scd2_merge`, computed as one plan with no intermediate writes."""
    dim = read_table(spark, tables_dir, "client_dim")
    return scd2.replay(dim, validation.valid_records(read_table(spark, tables_dir, "crm_topic")))


def scd2_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch winners of the full replay kept only as closed history."""
    dim = read_table(spark, tables_dir, "client_dim")
    return scd2.late_arrivals(dim, validation.valid_records(read_table(spark, tables_dir, "crm_topic")))


def day_messages(log: DataFrame, day: dt.date | str) -> DataFrame:
    """Messages stamped on one UTC day, as a timestamp range the Parquet scan can skip by."""
    start = dt.datetime.combine(as_date(day), dt.time(0), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return log.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def _one_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    log = day_messages(read_table(spark, tables_dir, "crm_topic"), day)
    return day_batch(validation.valid_records(log), day)


def scd2_initial_load(spark: SparkSession, tables_dir: str, day: str = "2026-02-01",
                      workspace: str | None = None) -> DataFrame:
    """Load one day of the log into a new, empty dimension as its first batch."""
    workspace = workspace or fresh_location(spark, "scd2_initial_load")
    create_dimension_if_absent(spark, f"{workspace}/empty_dim")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(spark.read.schema(DIM_SCHEMA).parquet(f"{workspace}/empty_dim"))
    store.merge(as_date(day).isoformat(), _one_day(spark, tables_dir, day), day)
    return store.read()


def scd2_merge_one_batch(spark: SparkSession, tables_dir: str, day: str = "2026-02-01",
                         workspace: str | None = None) -> DataFrame:
    """Merge one day of the log into the stored dimension in one commit; a rerun changes nothing."""
    workspace = workspace or fresh_location(spark, "scd2_merge_one_batch")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(read_table(spark, tables_dir, "client_dim"))
    store.merge(as_date(day).isoformat(), _one_day(spark, tables_dir, day), day)
    return store.read()


def superseded_rows(spark: SparkSession, tables_dir: str, day: str = "2026-02-01") -> DataFrame:
    """Stored current rows one day's batch closes, with the superseding record."""
    dim = read_table(spark, tables_dir, "client_dim")
    return scd2.superseded_rows(dim, _one_day(spark, tables_dir, day), day)


def dim_change_feed(spark: SparkSession, tables_dir: str, day: str = "2026-02-01") -> DataFrame:
    """Inserted and closed versions of one day's merge, for downstream tables."""
    dim = read_table(spark, tables_dir, "client_dim")
    return scd2.change_feed(dim, _one_day(spark, tables_dir, day), day)


def dim_close_out(spark: SparkSession, tables_dir: str, day: str = "2026-02-01",
                  workspace: str | None = None) -> DataFrame:
    """Close the rows one day's batch supersedes in a copy of the stored dimension; returns the changed rows.

    Only surrogate keys and end dates are written; no row is written again to close it.
    """
    workspace = workspace or fresh_location(spark, "dim_close_out")
    dim = read_table(spark, tables_dir, "client_dim")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(dim)
    closeouts = scd2.superseded_rows(dim, _one_day(spark, tables_dir, day), day)
    store.close_out(f"close-{as_date(day)}", closeouts)
    return store.read().join(closeouts.select("surrogate_key").distinct(), "surrogate_key", "left_semi")


def dim_append(spark: SparkSession, tables_dir: str, day: str = "2026-02-01",
               workspace: str | None = None) -> DataFrame:
    """Append one day's new versions, keyed by message, to a copy of the stored dimension."""
    workspace = workspace or fresh_location(spark, "dim_append")
    target = f"{workspace}/dim"
    read_table(spark, tables_dir, "client_dim").select(*CUSTOMER.columns).write.mode("overwrite").parquet(target)
    append_day(spark, target, _one_day(spark, tables_dir, day), day)
    return spark.read.parquet(target).select(*CUSTOMER.columns)


def append_day(spark: SparkSession, target: str, batch: DataFrame, day: dt.date | str) -> None:
    """Append the day's versions whose keys the table lacks, in the table's column order."""
    new_rows = scd2.initial_load(batch, day).select(*CUSTOMER.columns)
    present = spark.read.parquet(target).select("surrogate_key")
    fresh = new_rows.join(present, "surrogate_key", "left_anti").select(*CUSTOMER.columns)
    fresh.write.mode("append").parquet(target)


def dim_create_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the dimension and the ledger where absent; existing tables stay untouched."""
    dim_path = f"{tables_dir.rstrip('/')}/client_dim.parquet"
    ledger_path = f"{tables_dir.rstrip('/')}/offset_ledger.parquet"
    create_dimension_if_absent(spark, dim_path)
    create_ledger_if_absent(spark, ledger_path)
    return spark.read.parquet(dim_path).select(*CUSTOMER.columns)


def write_clustered(dim: DataFrame, ledger: DataFrame, dim_path: str, ledger_path: str) -> None:
    """Store the dimension split by current flag and sorted by name and validity, the ledger by time."""
    (
        dim.select(*CUSTOMER.columns)
        .sortWithinPartitions("is_current", "nome", "sobrenome", "effective_date")
        .write.mode("overwrite")
        .partitionBy("is_current")
        .parquet(dim_path)
    )
    ledger.select(*LEDGER_SCHEMA.names).orderBy("exec_date").write.mode("overwrite").parquet(ledger_path)


def dim_write_clustered(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Write the clustered dimension and ledger, and return the dimension as read back."""
    workspace = workspace or fresh_location(spark, "dim_write_clustered")
    write_clustered(
        read_table(spark, tables_dir, "client_dim"),
        read_table(spark, tables_dir, "offset_ledger"),
        f"{workspace}/dim",
        f"{workspace}/ledger",
    )
    return spark.read.parquet(f"{workspace}/dim").select(*CUSTOMER.columns)


def dim_dedupe_reruns(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Write the dimension without rerun duplicates to a new location and return it."""
    workspace = workspace or fresh_location(spark, "dim_dedupe_reruns")
    target = f"{workspace}/dim"
    dedupe_reruns(read_table(spark, tables_dir, "client_dim")).write.mode("overwrite").partitionBy(
        "is_current"
    ).parquet(target)
    return spark.read.parquet(target).select(*CUSTOMER.columns)


def scd2_merge_from_archive(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Rebuild a dimension from the legacy archive, one object per batch in landing order.

    All batches are merged in one plan: a key's winners are ordered by the
    object's landing time, then path, which gives the same dimension as
    merging the objects one at a time.  Skipped objects are written beside
    the dimension.
    """
    workspace = workspace or fresh_location(spark, "scd2_merge_from_archive")
    objects = read_table(spark, tables_dir, "bronze_objects")
    skipped_objects(objects).write.mode("overwrite").parquet(f"{workspace}/skipped_objects")
    empty = spark.createDataFrame([], DIM_SCHEMA)
    merged = scd2.replay(empty, archive_records(objects), order="batch_order")
    merged.write.mode("overwrite").partitionBy("is_current").parquet(f"{workspace}/dim")
    return spark.read.parquet(f"{workspace}/dim").select(*CUSTOMER.columns)


# What the merge jobs return, stated in SQL over the stored tables (DuckDB
# dialect), used by the tests as an independent statement of each result.
# The full replay is written in closed form: per email and batch day the
# winner; it becomes current when it reaches the greatest registration date
# among earlier winners and stored current rows; it stays current until the
# next winner that does; a stored current row closes on the first day whose
# winner is dated on or after it.
def _merge_sql(batches: str, stored: str, batch: str = "batch_day", order: str = "batch_day") -> str:
    """Closed form of merging ``batches`` (valid records) into ``stored``.

    Batches are the groups of ``batch`` taken in ``order``; each is processed
    on the UTC date of its records' ``ts``.
    """
    return f"""
WITH v AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS batch_day FROM ({batches})),
stored AS ({stored}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {batch}, email
                                 ORDER BY data_cadastro DESC, msg_offset DESC, partition DESC, topic DESC) AS r
    FROM v
),
m0 AS (SELECT email, max(data_cadastro) AS m0 FROM stored WHERE is_current = 1 GROUP BY email),
timeline AS (
    SELECT w.*, m0.m0,
           max(w.data_cadastro) OVER (PARTITION BY w.email ORDER BY {order}
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_best
    FROM (SELECT * FROM ranked WHERE r = 1) w LEFT JOIN m0 ON m0.email = w.email
),
judged AS (
    SELECT *, CASE WHEN prior_best IS NULL THEN m0 WHEN m0 IS NULL THEN prior_best
                   ELSE greatest(prior_best, m0) END AS bar
    FROM timeline
),
accepted AS (
    SELECT topic, partition, msg_offset,
           lead(batch_day) OVER (PARTITION BY email ORDER BY {order}) AS closed_on
    FROM judged WHERE bar IS NULL OR data_cadastro >= bar
),
new_rows AS (
    SELECT concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]) AS surrogate_key,
           nome, sobrenome, idade, email, data_cadastro, batch_day AS effective_date,
           CASE WHEN a.msg_offset IS NULL THEN batch_day ELSE coalesce(a.closed_on, DATE '2149-06-06') END
               AS end_date,
           CASE WHEN a.msg_offset IS NOT NULL AND a.closed_on IS NULL THEN 1 ELSE 0 END AS is_current
    FROM (SELECT *, md5(topic || ':' || CAST(partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR)) AS h
          FROM v) x
    LEFT JOIN accepted a USING (topic, partition, msg_offset)
),
closing AS (
    SELECT s.surrogate_key, min(j.batch_day) AS close_day
    FROM stored s JOIN judged j ON j.email = s.email AND j.data_cadastro >= s.data_cadastro
    WHERE s.is_current = 1
    GROUP BY s.surrogate_key
),
old_rows AS (
    SELECT s.surrogate_key, nome, sobrenome, idade, email, data_cadastro, effective_date,
           coalesce(c.close_day, end_date) AS end_date,
           CASE WHEN c.close_day IS NULL THEN is_current ELSE 0 END AS is_current
    FROM stored s LEFT JOIN closing c USING (surrogate_key)
)
SELECT * FROM old_rows UNION ALL SELECT * FROM new_rows
"""


_STORED_DIM_SQL = (
    "SELECT surrogate_key, nome, sobrenome, idade, email, data_cadastro, effective_date, end_date, is_current "
    "FROM client_dim"
)
_EMPTY_DIM_SQL = _STORED_DIM_SQL + " WHERE false"
_ONE_DAY_SQL = (
    f"SELECT * FROM ({VALID_RECORDS_SQL}) WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-02-01'"
)

SCD2_MERGE_SQL = _merge_sql(VALID_RECORDS_SQL, _STORED_DIM_SQL)
SCD2_REBUILD_FROM_LOG_SQL = _merge_sql(VALID_RECORDS_SQL, _EMPTY_DIM_SQL)
SCD2_MERGE_ONE_BATCH_SQL = _merge_sql(_ONE_DAY_SQL, _STORED_DIM_SQL)
SCD2_INITIAL_LOAD_SQL = _merge_sql(_ONE_DAY_SQL, _EMPTY_DIM_SQL)

DIM_APPEND_SQL = f"""
SELECT * FROM ({_STORED_DIM_SQL})
UNION ALL
SELECT * FROM ({SCD2_INITIAL_LOAD_SQL}) WHERE surrogate_key NOT IN (SELECT surrogate_key FROM client_dim)
"""

SUPERSEDED_ROWS_SQL = f"""
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY data_cadastro DESC, msg_offset DESC,
                                                         partition DESC, topic DESC) AS r
        FROM ({_ONE_DAY_SQL})
    ) WHERE r = 1
)
SELECT c.surrogate_key, c.email, c.data_cadastro AS stored_data_cadastro, c.effective_date,
       DATE '2026-02-01' AS end_date, 0 AS is_current, w.topic, w.partition, w.msg_offset, w.data_cadastro
FROM client_dim c JOIN w ON w.email = c.email AND w.data_cadastro >= c.data_cadastro
WHERE c.is_current = 1
"""

DIM_CLOSE_OUT_SQL = f"""
SELECT surrogate_key, nome, sobrenome, idade, email, data_cadastro, effective_date,
       DATE '2026-02-01' AS end_date, 0 AS is_current
FROM client_dim WHERE surrogate_key IN (SELECT surrogate_key FROM ({SUPERSEDED_ROWS_SQL}))
"""

DIM_CHANGE_FEED_SQL = f"""
SELECT 'insert' AS change, * FROM ({SCD2_MERGE_ONE_BATCH_SQL})
WHERE surrogate_key NOT IN (SELECT surrogate_key FROM client_dim)
UNION ALL
SELECT 'close' AS change, * FROM ({DIM_CLOSE_OUT_SQL})
"""

SCD2_LATE_ARRIVALS_SQL = """
WITH v AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS batch_day FROM ({valid})),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_day, email
                                     ORDER BY data_cadastro DESC, msg_offset DESC, partition DESC, topic DESC) AS r
        FROM v
    ) WHERE r = 1
),
m0 AS (SELECT email, max(data_cadastro) AS m0 FROM client_dim WHERE is_current = 1 GROUP BY email),
t AS (
    SELECT w.*, m0.m0,
           max(w.data_cadastro) OVER (PARTITION BY w.email ORDER BY w.batch_day
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_best
    FROM w LEFT JOIN m0 ON m0.email = w.email
),
b AS (
    SELECT *, CASE WHEN prior_best IS NULL THEN m0 WHEN m0 IS NULL THEN prior_best
                   ELSE greatest(prior_best, m0) END AS bar
    FROM t
)
SELECT topic, partition, msg_offset, email, data_cadastro, bar AS current_data_cadastro,
       batch_day AS processing_day, CAST(bar - data_cadastro AS INTEGER) AS days_late
FROM b WHERE data_cadastro < bar
""".format(valid=VALID_RECORDS_SQL)

# One batch per readable archived object, in order of the time in its name
# (ties by path); the path stands in for the topic and the position for the offset.
_ARCHIVE_BATCHES_SQL = f"""
SELECT e.path AS topic, 0 AS partition, CAST(e.position AS BIGINT) AS msg_offset, p.landed_at AS ts,
       p.landed_at, e.nome, e.sobrenome, e.idade, e.email, e.data_cadastro
FROM ({CLASSIFIED_ELEMENTS_SQL}) e JOIN ({BRONZE_OBJECT_PATHS_SQL}) p USING (path)
WHERE e.reason IS NULL
"""

SCD2_MERGE_FROM_ARCHIVE_SQL = _merge_sql(_ARCHIVE_BATCHES_SQL, _EMPTY_DIM_SQL, batch="topic", order="landed_at, topic")

# One scheduled run at 2026-04-01 00:00 UTC: the valid records among the
# messages beyond the ledger's positions form one batch processed on that day.
_UNREAD_BATCH_SQL = classification_sql(
    f"""SELECT topic, partition, "offset" AS msg_offset, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ts, value,
               try(decode(value)) AS txt
        FROM ({UNREAD_MESSAGES_SQL})""",
    "topic, partition, msg_offset, ts",
)

INGEST_AND_MERGE_SQL = _merge_sql(
    f"""SELECT topic, partition, msg_offset, ts, nome, sobrenome, idade, email, data_cadastro
        FROM ({_UNREAD_BATCH_SQL}) WHERE reason IS NULL""",
    _STORED_DIM_SQL,
)
