"""Landing, ledger, stream restarts and archive conversion on the smallest tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from scdflow.functions.dates import utc_date
from scdflow.operators import offsets, validation
from scdflow.plans import bronze_jobs, ingest_jobs, merge_jobs
from scdflow.plans.store import DimensionStore
from scdflow.sources import bronze
from scdflow.sources.tables import read_table
from scdflow.streaming import ingest_stream, validate_stream
from scdflow.streaming.merge_stream import start_merge
from scdflow.streaming.source import run_to_end


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_bronze_round_trip_and_layout(spark, tables, workspace):
    back = bronze_jobs.bronze_write_partitioned(spark, tables, f"{workspace}/b")
    log = read_table(spark, tables, "crm_topic")
    want = log.select(
        "topic", "partition", F.col("offset"), F.when(F.is_valid_utf8(F.col("value").cast("string")),
                                                     F.col("value").cast("string")),
        "value", F.year(utc_date("timestamp")), F.month(utc_date("timestamp")), F.dayofmonth(utc_date("timestamp")),
    )
    assert spark_rows(back) == spark_rows(want)
    folders = bronze.committed_folders(spark, f"{workspace}/b")
    assert folders and all(":" not in f.split("/b/", 1)[1] for f in folders)
    assert any("/day=5/" in f for f in folders) and not any("/day=05/" in f for f in folders)


def test_read_batch_reads_only_that_day(spark, tables, workspace):
    got = bronze_jobs.bronze_read_batch(spark, tables, "2026-03-02", f"{workspace}/b")
    log = read_table(spark, tables, "crm_topic").where(utc_date("timestamp") == dt.date(2026, 3, 2))
    assert spark_rows(got) == spark_rows(log.select("topic", "partition", "offset", "value"))
    assert len(bronze.committed_folders(spark, f"{workspace}/b", 2026, 3, 2)) >= 1


def brute_force_unread(log_rows, ledger_rows):
    pos = {}
    for r in ledger_rows:
        pair = ("crm.clientes.cadastro", 0) if r["partition"] is None else (r["kafka_topic"], r["partition"])
        pos[pair] = max(pos.get(pair, -1), r["last_offset"])
    return {(r["topic"], r["partition"], r["offset"]) for r in log_rows
            if (r["topic"], r["partition"]) not in pos or r["offset"] > pos[(r["topic"], r["partition"])]}


def test_ingest_lands_unread_once_then_nothing(spark, tables, workspace):
    log = read_table(spark, tables, "crm_topic")
    ledger = f"{workspace}/ledger"
    read_table(spark, tables, "offset_ledger").write.parquet(ledger)
    want = brute_force_unread(log.collect(), spark.read.parquet(ledger).collect())
    rows = ingest_jobs.ingest_to_bronze(log, ledger, f"{workspace}/b", "2026-04-01 00:00:00")
    landed = bronze.read_bronze(spark, f"{workspace}/b")
    assert {(r["topic"], r["partition"], r["msg_offset"]) for r in landed.collect()} == want
    assert rows is not None and sum(r["messages"] for r in rows.collect()) == len(want)
    before = spark.read.parquet(ledger).count()
    assert ingest_jobs.ingest_to_bronze(log, ledger, f"{workspace}/b", "2026-04-02 00:00:00") is None
    assert spark.read.parquet(ledger).count() == before


def test_compacted_ledger_resumes_at_same_positions(spark, tables, workspace):
    ledger = f"{workspace}/ledger"
    read_table(spark, tables, "offset_ledger").write.parquet(ledger)
    log = read_table(spark, tables, "crm_topic")
    before = spark_rows(offsets.resume_positions(log, spark.read.parquet(ledger)).drop("ledger_rows"))
    ingest_jobs.compact_ledger(spark, ledger)
    after = spark_rows(offsets.resume_positions(log, spark.read.parquet(ledger)).drop("ledger_rows"))
    assert before == after
    assert not [p for p in os.listdir(workspace) if "compacting" in p]


def split_log(spark, tables, folder):
    """Write the log as two files, the second appearing only for the restarted stream."""
    log = read_table(spark, tables, "crm_topic")
    first = log.where(F.col("timestamp") < F.lit(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)))
    second = log.where(F.col("timestamp") >= F.lit(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)))
    first.coalesce(1).write.parquet(f"{folder}/a")
    second.coalesce(1).write.parquet(f"{folder}/b")
    src = f"{folder}/src"
    os.makedirs(src)
    return log, [f"{folder}/{p}/{n}" for p in "ab" for n in os.listdir(f"{folder}/{p}") if n.endswith(".parquet")], src


def test_ingest_stream_survives_restart(spark, tables, workspace):
    log, files, src = split_log(spark, tables, workspace)
    ledger, root, ckpt = f"{workspace}/ledger", f"{workspace}/bronze", f"{workspace}/ckpt"
    os.link(files[0], f"{src}/part-0.parquet")
    run_to_end(ingest_stream.start_ingest(spark, src, ledger, root, ckpt))
    os.link(files[1], f"{src}/part-1.parquet")
    run_to_end(ingest_stream.start_ingest(spark, src, ledger, root, ckpt))
    run_to_end(ingest_stream.start_ingest(spark, src, ledger, root, ckpt))
    landed = bronze.read_bronze(spark, root).select("topic", "partition", "msg_offset", "payload_bytes")
    assert spark_rows(landed) == spark_rows(log.select("topic", "partition", "offset", "value"))


def test_validate_stream_routes_every_message_once(spark, tables, workspace):
    got = validate_stream.validate_stream(spark, tables, workspace)
    log = read_table(spark, tables, "crm_topic")
    classified = validation.classify_messages(log).select(
        "topic", "partition", "msg_offset", F.col("reason").isNull(), "reason"
    )
    assert spark_rows(got) == spark_rows(classified)


def test_stream_merge_laws(spark, tables, workspace):
    log, files, src = split_log(spark, tables, workspace)
    dim = read_table(spark, tables, "client_dim")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(dim)
    args = (store, f"{workspace}/ledger", f"{workspace}/bronze", f"{workspace}/ckpt")
    os.link(files[0], f"{src}/part-0.parquet")
    run_to_end(start_merge(spark, src, *args))
    os.link(files[1], f"{src}/part-1.parquet")
    run_to_end(start_merge(spark, src, *args))
    out = store.read()
    stored_keys = {r["surrogate_key"] for r in dim.collect()}
    new = [r for r in out.collect() if r["surrogate_key"] not in stored_keys]
    valid = validation.valid_records(log)
    assert len(new) == valid.count()
    assert out.count() == dim.count() + len(new)
    assert all(r["effective_date"] <= r["end_date"] for r in new)
    latest = {r["email"]: r["m"] for r in valid.groupBy("email").agg(F.max("data_cadastro").alias("m")).collect()}
    assert all(r["data_cadastro"] >= latest[r["email"]] for r in new if r["is_current"] == 1)


def test_archive_conversion_is_idempotent(spark, tables, workspace):
    first = spark_rows(bronze_jobs.bronze_backfill_archive(spark, tables, workspace))
    again = spark_rows(bronze_jobs.bronze_backfill_archive(spark, tables, workspace))
    assert first == again
    assert sum(first.values()) == bronze.archive_elements(read_table(spark, tables, "bronze_objects")).count()


def test_archive_merge_equals_object_by_object(spark, tables, workspace):
    objects = read_table(spark, tables, "bronze_objects")
    got = spark_rows(merge_jobs.scd2_merge_from_archive(spark, tables, f"{workspace}/one_plan"))
    records = bronze_jobs.archive_records(objects)
    order = sorted({(r["batch_order"]["landed_at"], r["topic"], r["batch_day"])
                    for r in records.select("batch_order", "topic", "batch_day").collect()})
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(None)
    for i, (_, path, day) in enumerate(order):
        batch = records.where(F.col("topic") == path).drop("batch_day", "batch_order")
        store.merge(f"{i:06d}", batch, day)
    assert got == spark_rows(store.read())


def test_daily_commits_equal_one_plan_and_resume_after_the_last_day(spark, tables, workspace):
    log = read_table(spark, tables, "crm_topic")
    dim = read_table(spark, tables, "client_dim")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(dim)
    got = spark_rows(merge_jobs.replay_log_by_day(store, log, workspace))
    assert got == spark_rows(merge_jobs.scd2_replay(spark, tables))
    commits = store.commits()
    batches = [c for c in commits if c["batch"]]  # the others fold what these have changed
    assert len(batches) == 1 + log.select(utc_date("timestamp")).distinct().count()
    assert spark_rows(merge_jobs.replay_log_by_day(DimensionStore(spark, store.root), log, workspace)) == got
    assert DimensionStore(spark, store.root).commits() == commits
