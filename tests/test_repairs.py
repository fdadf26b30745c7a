"""Recovering skipped messages twice, replaying a log that has grown, and database options."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from scdflow.operators.offsets import unread_messages
from scdflow.plans import ingest_jobs
from scdflow.plans.ingest_jobs import recover_skipped
from scdflow.plans.merge_jobs import replay_log_by_day
from scdflow.plans.store import DimensionStore
from scdflow.sources.bronze import read_bronze
from scdflow.sources.database import read_options, write_options


def tables(spark, data_root, *names):
    return [spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in names]


def test_second_recovery_finds_nothing_and_changes_nothing(spark, data_root, workspace):
    dim, *inputs = tables(spark, data_root, "client_dim", "crm_topic", "offset_ledger", "bronze_landings")
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(dim)
    first = recover_skipped(store, *inputs, f"{workspace}/bronze", "2026-04-01 00:00:00")
    assert first.count() > 0
    after = spark_rows(store.read())
    assert recover_skipped(store, *inputs, f"{workspace}/bronze", "2026-04-02 00:00:00").count() == 0
    assert spark_rows(store.read()) == after


def test_replay_merges_days_that_the_log_has_gained(spark, data_root, workspace):
    (log,) = tables(spark, data_root, "crm_topic")
    days = [r[0] for r in log.select(F.to_date("timestamp")).distinct().sort(F.to_date("timestamp")).limit(3).collect()]
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(None)
    for last in days[1:]:
        replay_log_by_day(store, log.where(F.to_date("timestamp") <= F.lit(last)), workspace)
    assert [c["batch"] for c in store.commits()] == ["base", *(d.isoformat() for d in days)]


def test_catch_up_stopped_before_its_ledger_rows_lands_every_message_once(spark, data_root, workspace, monkeypatch):
    log, stored = tables(spark, data_root, "crm_topic", "offset_ledger")
    ledger, bronze = f"{workspace}/ledger", f"{workspace}/bronze"
    stored.write.parquet(ledger)
    unread = unread_messages(log, stored)
    most = unread.groupBy("topic", "partition").count().agg(F.max("count")).first()[0] // 2 + 1
    append, calls = ingest_jobs.advance_ledger, []

    def stops_at_second(rows, path):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("stopped")
        append(rows, path)

    monkeypatch.setattr(ingest_jobs, "advance_ledger", stops_at_second)
    with pytest.raises(OSError):
        ingest_jobs.catch_up(log, ledger, bronze, f"{workspace}/runs", "2026-04-01 23:59:00", most)
    ingest_jobs.catch_up(log, ledger, bronze, f"{workspace}/runs", "2026-04-02 00:01:00", most)
    assert len(calls) == 3
    landed = read_bronze(spark, bronze).select("topic", "partition", "msg_offset")
    assert spark_rows(landed) == spark_rows(unread.select("topic", "partition", "offset"))
    assert unread_messages(log, spark.read.parquet(ledger)).isEmpty()


def test_repeated_catch_up_lands_what_the_log_has_gained(spark, data_root, workspace, monkeypatch):
    log, stored = tables(spark, data_root, "crm_topic", "offset_ledger")
    ledger, bronze, plan = f"{workspace}/ledger", f"{workspace}/bronze", f"{workspace}/runs"
    stored.write.parquet(ledger)
    unread = unread_messages(log, stored)
    ends = unread.groupBy("topic", "partition").agg(F.expr("percentile(offset, array(0.3, 0.6))").alias("at"))

    def log_up_to(k):
        return log.join(ends, ["topic", "partition"], "left").where(f"at is null or offset <= at[{k}]").select(*log.columns)

    ingest_jobs.catch_up(log.join(unread, ["topic", "partition", "offset"], "left_anti").select(*log.columns), ledger, bronze, plan, "2026-04-01 00:00:00")
    append = ingest_jobs.advance_ledger

    def stops(rows, path):
        raise OSError("stopped")

    monkeypatch.setattr(ingest_jobs, "advance_ledger", stops)
    with pytest.raises(OSError):
        ingest_jobs.catch_up(log_up_to(0), ledger, bronze, plan, "2026-04-01 00:00:00")
    monkeypatch.setattr(ingest_jobs, "advance_ledger", append)
    ingest_jobs.catch_up(log_up_to(1), ledger, bronze, plan, "2026-04-01 00:00:00")
    runs = spark_rows(ingest_jobs.catch_up(log, ledger, bronze, plan, "2026-04-02 00:00:00"))
    landed = read_bronze(spark, bronze).select("topic", "partition", "msg_offset")
    assert spark_rows(landed) == spark_rows(unread.select("topic", "partition", "offset"))
    assert {r[0] for r in runs} == set(range(1, max(runs)[0] + 1)) and sum(r[5] for r in runs) == unread.count()
    assert spark_rows(ingest_jobs.catch_up(log, ledger, bronze, plan, "2026-04-03 00:00:00")) == runs


def test_a_long_catch_up_reads_the_log_a_few_times(spark, data_root, workspace, monkeypatch):
    log, stored = tables(spark, data_root, "crm_topic", "offset_ledger")
    ledger, bronze = f"{workspace}/ledger", f"{workspace}/bronze"
    stored.write.parquet(ledger)
    land, landings = ingest_jobs.bronze.land, []
    monkeypatch.setattr(ingest_jobs.bronze, "land", lambda *given: landings.append(land(*given)))
    runs = ingest_jobs.catch_up(log, ledger, bronze, f"{workspace}/runs", "2026-04-01 23:59:00", 20)
    assert len(landings) <= ingest_jobs.LANDINGS < runs.select("run_no").distinct().count()
    found = read_bronze(spark, bronze).groupBy("batch_id", "topic", "partition").agg(F.max("msg_offset"), F.count("*")).drop("batch_id")
    assert spark_rows(found) == spark_rows(runs.select("topic", "partition", "last_offset", "messages"))
    first = runs.where("run_no = 1").select("topic", "partition", "last_offset")
    assert any(ingest_jobs.run_id("2026-04-01 23:59:00", first) in folder for folder in landings[0])


def test_database_reads_are_cut_by_day():
    options = read_options("jdbc:x:y", "dim", dt.date(2026, 1, 1), dt.date(2026, 3, 1), 8)
    assert options["partitionColumn"] == "effective_date" and options["numPartitions"] == "8"
    assert (options["lowerBound"], options["upperBound"]) == ("2026-01-01", "2026-03-01")
    assert write_options("jdbc:x:y", "dim", 4)["numPartitions"] == "4"
