"""Scheduled consumer runs: land what the ledger has not seen, merge it, then advance the ledger.

A run's order of effects is what makes it safe to retry:

1. messages beyond each (topic, partition)'s high-water position are landed in
   bronze under the run's ``batch_id`` (a retry overwrites its own folders);
2. in :func:`ingest_and_merge`, the landed batch is validated and merged into
   the dimension store in one commit (a retry finds the batch committed);
3. only then are ledger rows appended.  A run that fails earlier leaves the
   ledger as it was, so the next run reads the same messages again, and
   duplicate ledger rows are harmless because positions are maxima.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.dates import SECONDS_PER_DAY, utc_date, utc_instant
from scdflow.functions.keys import message_key
from scdflow.functions.records import classify_payloads
from scdflow.operators import offsets
from scdflow.operators.validation import RECORD_COLUMNS, quarantine_rows
from scdflow.plans.log_jobs import CLASSIFIED_MESSAGES_SQL, LEDGER_PAIRS_SQL
from scdflow.plans.store import DimensionStore
from scdflow.sources import bronze
from scdflow.sources.storage import fresh_location, is_committed, path_exists, rename
from scdflow.sources.tables import compacted_copy, create_ledger_if_absent, read_table, spread
from scdflow.sources.topic import messages
from scdflow.spec import LEDGER_SCHEMA

DEFAULT_RUN_TIME = "2026-04-01 00:00:00"
#: Messages that one run of a catch-up reads from a topic partition at most.
RUN_MESSAGES = 1000
#: Times that a catch-up reads the log to land its runs at most.
LANDINGS = 8


def run_id(run_time: dt.datetime | str, positions: DataFrame) -> str:
    """Folder-safe id of a run: its time and a checksum of the ``positions`` it starts from.

    A retry starts from the same positions and replaces its own folders; a run
    that reads newer messages at the same time gets an id of its own.
    """
    start = positions.agg(F.bit_xor(F.xxhash64("topic", "partition", "last_offset"))).first()[0] or 0
    return f"run-{utc_instant(run_time):%Y%m%dT%H%M%S}-{start & (1 << 64) - 1:016x}"


def land_unread(log: DataFrame, ledger_path: str, bronze_root: str, run_time: dt.datetime | str) -> DataFrame | None:
    """Land the messages beyond the ledger's positions; returns the landed rows, or None when none is new."""
    spark = log.sparkSession
    create_ledger_if_absent(spark, ledger_path)
    ledger = current_ledger(spark, ledger_path)
    unread = offsets.unread_messages(log, ledger)
    if unread.isEmpty():
        return None
    bid = run_id(run_time, offsets.high_water(ledger))
    when = F.lit(utc_instant(run_time))
    bronze.land(bronze.landing_rows(messages(spread(unread)), when, bid), bronze_root)
    return bronze.read_bronze(spark, bronze_root, batch_id=bid)


def ledger_rows(landed: DataFrame, run_time: dt.datetime | str) -> DataFrame:
    """Per (topic, partition) landed: last offset, message count and run time."""
    return offsets.batch_last_offsets(landed.withColumnRenamed("msg_offset", "offset"), run_time)


def advance_ledger(rows: DataFrame, ledger_path: str) -> None:
    """Append ledger rows (the four stored columns)."""
    rows.select(*LEDGER_SCHEMA.names).write.mode("append").parquet(ledger_path)


def ingest_to_bronze(log: DataFrame, ledger_path: str, bronze_root: str, run_time: dt.datetime | str) -> DataFrame | None:
    """One consumer run without a merge: land, then append ledger rows; returns the appended rows."""
    landed = land_unread(log, ledger_path, bronze_root, run_time)
    if landed is None:
        return None
    rows = ledger_rows(landed, run_time)
    advance_ledger(rows, ledger_path)
    return rows


def current_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger's rows, appended ones and those of its latest compaction."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _workspace_ledger(spark: SparkSession, tables_dir: str, workspace: str) -> str:
    """A ledger table for this workspace, seeded once from the stored ledger, or empty where none is stored."""
    path = f"{workspace}/ledger"
    if not is_committed(spark, path):
        if path_exists(spark, f"{tables_dir}/offset_ledger.parquet"):
            stored = read_table(spark, tables_dir, "offset_ledger").select(*LEDGER_SCHEMA.names)
            stored.write.mode("overwrite").parquet(path)
        create_ledger_if_absent(spark, path)
    return path


def ingest_topic_to_bronze(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME,
                           workspace: str | None = None) -> DataFrame:
    """Land every message not yet consumed, record the new positions, and return the landed rows."""
    workspace = workspace or fresh_location(spark, "ingest")
    ledger = _workspace_ledger(spark, tables_dir, workspace)
    root = f"{workspace}/bronze"
    ingest_to_bronze(read_table(spark, tables_dir, "crm_topic"), ledger, root, run_time)
    landed = bronze.read_bronze(spark, root).where(F.col("ingested_at") == F.lit(utc_instant(run_time)))
    return landed.select(
        "topic", "partition", "msg_offset", F.col("payload_bytes").alias("payload"), "ingested_at", "year", "month", "day"
    )


def _plan_unread(log: DataFrame, ledger_path: str, plan_path: str, run_time: dt.datetime | str, most: int) -> None:
    """Add runs for everything unread to the plan, numbered on from those it has."""
    spark = log.sparkSession
    ledger = current_ledger(spark, ledger_path)
    runs = offsets.bounded_runs(log, ledger, most).withColumn("exec_date", F.lit(utc_instant(run_time)))
    if not is_committed(spark, plan_path):
        runs.write.mode("overwrite").parquet(plan_path)
    elif not offsets.unread_messages(log, ledger).isEmpty():
        last = spark.read.parquet(plan_path).agg(F.max("run_no")).first()[0] or 0
        # One file, so that the added runs appear all at once or not at all.
        runs.withColumn("run_no", F.col("run_no") + last).repartition(1).write.mode("append").parquet(plan_path)


def with_run_ids(runs: DataFrame) -> DataFrame:
    """Planned runs with their ``batch_id``, the :func:`run_id` of their time and the positions they reach."""
    second = F.pmod(F.unix_seconds("exec_date"), F.lit(SECONDS_PER_DAY))
    clock = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    reached = F.bit_xor(F.xxhash64("topic", "partition", "last_offset"))
    ids = runs.groupBy("run_no", "exec_date").agg(reached.alias("_reached")).select("run_no", F.format_string(
        "run-%sT%02d%02d%02d-%016x", F.regexp_replace(utc_date("exec_date").cast("string"), "-", ""), *clock, "_reached").alias("batch_id"))
    return runs.join(ids, "run_no")


def _land_open_runs(log: DataFrame, ledger_path: str, bronze_root: str, plan_path: str) -> None:
    """Land the planned runs that the ledger doesn't have, in order, each before its ledger rows.

    However many runs there are, the log is read ``LANDINGS`` times at most: each time
    lands as many runs in a row, every one in folders of its own.
    """
    spark = log.sparkSession
    plan = spark.read.parquet(plan_path)
    known = offsets.high_water(current_ledger(spark, ledger_path)).select("topic", "partition", F.col("last_offset").alias("_known"))
    open_runs = plan.join(known, ["topic", "partition"], "left").where("_known is null or last_offset > _known")
    numbers = [run_no for (run_no,) in open_runs.select("run_no").distinct().orderBy("run_no").collect()]
    together = max(1, -(-len(numbers) // LANDINGS))
    for at in range(0, len(numbers), together):
        runs = plan.where(F.col("run_no").isin(numbers[at:at + together]))
        unread = offsets.messages_of_runs(log, with_run_ids(runs)).withColumnsRenamed({"offset": "msg_offset", "timestamp": "ts"})
        bronze.land(bronze.landing_rows(unread, F.col("exec_date"), F.col("batch_id")), bronze_root)
        advance_ledger(runs.withColumnRenamed("topic", "kafka_topic"), ledger_path)


def catch_up(log: DataFrame, ledger_path: str, bronze_root: str, plan_path: str, run_time: dt.datetime | str,
             most: int = RUN_MESSAGES) -> DataFrame:
    """Land everything unread in runs of at most ``most`` messages per topic partition; returns all runs planned so far.

    The runs are kept in ``plan_path``, with their time.  A catch-up that stopped
    first goes on from there: runs that the ledger has are left alone, and one that
    landed without its ledger rows replaces its own folders.  What the log has
    gained since is then planned and landed in further runs.
    """
    spark = log.sparkSession
    create_ledger_if_absent(spark, ledger_path)
    if is_committed(spark, plan_path):
        _land_open_runs(log, ledger_path, bronze_root, plan_path)
    _plan_unread(log, ledger_path, plan_path, run_time, most)
    _land_open_runs(log, ledger_path, bronze_root, plan_path)
    return spark.read.parquet(plan_path).drop("exec_date")


def catch_up_in_runs(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME, most: int = RUN_MESSAGES,
                     workspace: str | None = None) -> DataFrame:
    """Catch up with the log in bounded runs, against a copy of the stored ledger."""
    workspace = workspace or fresh_location(spark, "catch_up")
    ledger = _workspace_ledger(spark, tables_dir, workspace)
    log = read_table(spark, tables_dir, "crm_topic")
    return catch_up(log, ledger, f"{workspace}/bronze", f"{workspace}/runs", run_time, most)


def offset_ledger_append(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME,
                         workspace: str | None = None) -> DataFrame:
    """The ledger rows one consumer run appends, with the number of messages each covers."""
    workspace = workspace or fresh_location(spark, "ledger_append")
    ledger = _workspace_ledger(spark, tables_dir, workspace)
    root = f"{workspace}/bronze"
    ingest_to_bronze(read_table(spark, tables_dir, "crm_topic"), ledger, root, run_time)
    landed = bronze.read_bronze(spark, root).where(F.col("ingested_at") == F.lit(utc_instant(run_time)))
    return ledger_rows(landed, run_time)


def compact_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Replace a ledger by its compacted form, once the compacted copy is complete.

    The old ledger stays beside the new one under a name of its own.  If a
    failure comes between the two renamings, the next use of the ledger puts the
    finished copy in its place.  No consumer may run meanwhile.
    """
    ledger_path = ledger_path.rstrip("/")
    offsets.ledger_compact(current_ledger(spark, ledger_path)).write.mode("overwrite").parquet(compacted_copy(ledger_path))
    rename(spark, ledger_path, f"{ledger_path}.before-{uuid.uuid4().hex[:12]}")
    create_ledger_if_absent(spark, ledger_path)
    return spark.read.parquet(ledger_path)


def ledger_compact(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Compact a copy of the stored ledger to one high-water row per topic partition."""
    workspace = workspace or fresh_location(spark, "ledger_compact")
    return compact_ledger(spark, _workspace_ledger(spark, tables_dir, workspace))


def landed_messages(landed: DataFrame) -> DataFrame:
    """Landed bronze rows in the shape of log messages, for validation."""
    return landed.select("topic", "partition", "msg_offset", "ts", F.col("payload_bytes").alias("value"))


def merge_landed(store: DimensionStore, landed: DataFrame, batch_id: str, day: dt.date, quarantine_root: str) -> DataFrame:
    """Validate a landed batch, quarantine its invalid messages and merge the rest in one commit; returns the validated batch.

    The batch is kept beside the dimension once its messages are parsed, as the merge
    reads it several times.
    """
    validated = f"{store.root}/validated/batch_id={batch_id}"
    classified = classify_payloads(spread(landed_messages(landed)), "value")
    keep_bytes = F.when(F.col("reason").isNotNull(), F.col("value"))
    classified.select(*RECORD_COLUMNS, keep_bytes.alias("value"), "reason").write.mode("overwrite").parquet(validated)
    batch = store.spark.read.parquet(validated)
    quarantine_rows(batch).write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}")
    positions = [r.asDict() for r in offsets.batch_last_offsets(batch.withColumnRenamed("msg_offset", "offset"), day.isoformat())
                 .select("kafka_topic", "partition", "last_offset").collect()]
    store.merge(batch_id, batch.where(F.col("reason").isNull()).select(*RECORD_COLUMNS), day, positions)
    return batch


def catch_up_ledger(store: DimensionStore, ledger_path: str, run_time: dt.datetime | str) -> None:
    """Append the positions of merged batches that the ledger lacks.

    They are missing when a run stopped between its merge and its ledger rows;
    without them the next run would merge the same messages again.
    """
    create_ledger_if_absent(store.spark, ledger_path)
    merged = store.spark.createDataFrame(store.positions(), "kafka_topic string, partition int, last_offset bigint")
    merged = merged.groupBy("kafka_topic", "partition").agg(F.max("last_offset").alias("last_offset"))
    known = offsets.high_water(current_ledger(store.spark, ledger_path)).select(
        F.col("topic").alias("kafka_topic"), "partition", F.col("last_offset").alias("_known"))
    missing = merged.join(known, ["kafka_topic", "partition"], "left").where("_known is null or last_offset > _known")
    rows = missing.withColumn("exec_date", F.lit(utc_instant(run_time))).select(*LEDGER_SCHEMA.names).collect()
    if rows:  # one row for each topic partition at most
        advance_ledger(store.spark.createDataFrame(rows, LEDGER_SCHEMA), ledger_path)


def consume_and_merge(store: DimensionStore, log: DataFrame, ledger_path: str, bronze_root: str,
                      run_time: dt.datetime | str) -> bool:
    """One scheduled run: land what is new, merge it, then advance the ledger; False when nothing was new."""
    catch_up_ledger(store, ledger_path, run_time)
    landed = land_unread(log, ledger_path, bronze_root, run_time)
    if landed is None:
        return False
    bid = landed.select("batch_id").first()[0]
    day = utc_instant(run_time).date()
    batch = merge_landed(store, landed, bid, day, f"{bronze_root}/_quarantine")
    advance_ledger(ledger_rows(batch, run_time), ledger_path)
    return True


def ingest_and_merge(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME,
                     workspace: str | None = None) -> DataFrame:
    """One consumer run end to end against copies of the stored ledger and dimension."""
    workspace = workspace or fresh_location(spark, "ingest_and_merge")
    ledger = _workspace_ledger(spark, tables_dir, workspace)
    store = DimensionStore(spark, f"{workspace}/dim")
    stored = path_exists(spark, f"{tables_dir}/client_dim.parquet")
    store.initialize(read_table(spark, tables_dir, "client_dim") if stored else None)
    consume_and_merge(store, read_table(spark, tables_dir, "crm_topic"), ledger, f"{workspace}/bronze", run_time)
    return store.read()


def recover_skipped(store: DimensionStore, log: DataFrame, ledger: DataFrame, landings: DataFrame, bronze_root: str,
                    run_time: dt.datetime | str) -> DataFrame:
    """Land the messages that the ledger passed but bronze never received, and merge them as one batch.

    Returns the messages this run landed with their ``outcome``: ``current``,
    ``history`` or ``invalid``.  The ledger is already beyond them and stays as it
    is.  A repeat finds them landed; one that follows a stop before the merge
    merges what was landed.
    """
    spark, when = log.sparkSession, utc_instant(run_time)
    position, batch = ["topic", "partition", "msg_offset"], f"recovery-{when:%Y%m%dT%H%M%S}"
    known = landings.select(*position).unionByName(bronze.read_bronze(spark, bronze_root).select(*position))
    skipped = offsets.skipped_messages(log, ledger, known).where("skipped").drop("skipped")
    bronze.land(bronze.landing_rows(messages(skipped), F.lit(when), batch), bronze_root)
    landed = bronze.read_bronze(spark, bronze_root, batch_id=batch)
    quarantine = f"{bronze_root}/_quarantine"
    if not store.has(batch) and not landed.isEmpty():
        merge_landed(store, landed, batch, when.date(), quarantine)
    if not store.has(batch):
        return landed.select(*position, F.col("payload_bytes").alias("payload"), "ingested_at", F.lit("invalid").alias("outcome"))
    invalid = spark.read.parquet(f"{quarantine}/batch_id={batch}").select(*position, F.lit(True).alias("_invalid"))
    opened = store.current().select(F.col("surrogate_key").alias("_key"), F.lit(True).alias("_open"))
    found = landed.join(invalid, position, "left").join(opened, message_key() == F.col("_key"), "left")
    outcome = F.when(F.col("_invalid"), "invalid").when(F.col("_open"), "current").otherwise("history")
    return found.select(*position, F.col("payload_bytes").alias("payload"), "ingested_at", outcome.alias("outcome"))


def recover_skipped_messages(spark: SparkSession, tables_dir: str, run_time: str = DEFAULT_RUN_TIME,
                             workspace: str | None = None) -> DataFrame:
    """Repair what the stored ledger skipped, in a copy of the stored dimension."""
    workspace = workspace or fresh_location(spark, "recovery")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(read_table(spark, tables_dir, "client_dim"))
    log, ledger, landings = (read_table(spark, tables_dir, name) for name in ("crm_topic", "offset_ledger", "bronze_landings"))
    return recover_skipped(store, log, ledger, landings, f"{workspace}/bronze", run_time)


# The recovered messages and what becomes of them, stated in SQL over the stored tables (DuckDB dialect).
RECOVER_SKIPPED_MESSAGES_SQL = f"""
WITH hw AS (SELECT topic, part, max(last_offset) AS position FROM ({LEDGER_PAIRS_SQL}) GROUP BY topic, part),
skipped AS (
    SELECT m.* FROM ({CLASSIFIED_MESSAGES_SQL}) m
    JOIN hw ON hw.topic = m.topic AND hw.part = m.partition AND m.msg_offset <= hw.position
    ANTI JOIN bronze_landings b ON b.topic = m.topic AND b.partition = m.partition AND b.msg_offset = m.msg_offset
),
stored AS (SELECT email, max(data_cadastro) AS newest FROM client_dim WHERE is_current = 1 GROUP BY email),
ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY reason IS NULL, s.email
                                   ORDER BY data_cadastro DESC, msg_offset DESC, partition DESC, topic DESC) AS place, newest
    FROM skipped s LEFT JOIN stored ON stored.email = s.email
)
SELECT topic, partition, msg_offset, value AS payload, TIMESTAMP '2026-04-01 00:00:00' AS ingested_at,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN place = 1 AND (newest IS NULL OR newest <= data_cadastro) THEN 'current' ELSE 'history' END AS outcome
FROM ranked
"""

# The runs of a catch-up, stated in SQL over the stored tables (DuckDB dialect).
CATCH_UP_IN_RUNS_SQL = f"""
WITH hw AS (SELECT topic, part, max(last_offset) AS position FROM ({LEDGER_PAIRS_SQL}) GROUP BY topic, part),
unread AS (
    SELECT c.topic, c.partition, c."offset" AS o, position,
           CAST((row_number() OVER (PARTITION BY c.topic, c.partition ORDER BY c."offset") - 1) // {RUN_MESSAGES} + 1 AS INTEGER) AS run_no
    FROM crm_topic c LEFT JOIN hw ON hw.topic = c.topic AND hw.part = c.partition
    WHERE position IS NULL OR c."offset" > position
),
runs AS (SELECT run_no, topic, partition, any_value(position) AS position, max(o) AS last_offset, count(*) AS messages
         FROM unread GROUP BY run_no, topic, partition)
SELECT run_no, topic, partition,
       coalesce(lag(last_offset) OVER (PARTITION BY topic, partition ORDER BY run_no), position, -1) + 1 AS start_offset,
       last_offset, messages
FROM runs
"""
