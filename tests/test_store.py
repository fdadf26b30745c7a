"""The dimension store: what a commit writes, folding, and several writers.

All customers here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from scdflow.plans import store as store_module
from scdflow.plans.merge_jobs import replay_log_by_day, scd2_initial_load
from scdflow.plans.store import DimensionStore
from scdflow.sources.storage import read_text, write_text
from scdflow.sources.tables import by_folder, small_tasks
from scdflow.spec import DIM_SCHEMA
from test_restarts import log_of, records


@pytest.fixture()
def store(spark, workspace):
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(None)
    store.merge("first", records(spark, [(0, k, f"{k}@x.example", "2026-01-01", "2026-02-01") for k in range(200)]), "2026-02-01")
    return store


def rows_written(store, commit):
    return {row.change: row["count"] for row in store.spark.read.parquet(commit["folder"]).groupBy("change").count().collect()}


def test_a_small_batch_writes_few_rows(spark, store):
    store.merge("second", records(spark, [(0, 900, "5@x.example", "2026-01-02", "2026-02-02"), (0, 901, "6@x.example", "2025-01-02", "2026-02-02")]), "2026-02-02")
    assert rows_written(store, store.commits()[-1]) == {"open": 1, "history": 1, "close": 1}
    assert store.current().count() == 200 and store.read().count() == 202


def test_an_empty_dimension_and_an_empty_batch_write_nothing(spark, workspace):
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(spark.createDataFrame([], DIM_SCHEMA))
    assert store.merge("empty", records(spark, [(0, 1, "a@x.example", "2026-01-01", "2026-02-01")]).where("false"), "2026-02-01")
    assert [(c["batch"], c["folder"], c["changed"]) for c in store.commits()] == [("base", None, 0), ("empty", None, 0)]
    assert store.merge("first", records(spark, [(0, 1, "a@x.example", "2026-01-01", "2026-02-01")]), "2026-02-01")
    assert [(r.email, r.is_current) for r in store.read().collect()] == [("a@x.example", 1)]


def test_an_initial_load_takes_the_records_of_its_day_if_there_are_any(spark, workspace):
    log_of(spark, [(0, 1, "a@x.example", "2026-01-01", "2026-02-01"), (0, 2, "a@x.example", "2026-01-05", "2026-02-01"),
                   (0, 3, "b@x.example", "2026-01-01", "2026-02-02")]).write.parquet(f"{workspace}/tables/crm_topic.parquet")
    loaded = {day: scd2_initial_load(spark, f"{workspace}/tables", day, f"{workspace}/{day}").collect() for day in ("2026-02-01", "2026-02-03")}
    assert sorted((r.email, r.data_cadastro.day, r.is_current) for r in loaded["2026-02-01"]) == [("a@x.example", 1, 0), ("a@x.example", 5, 1)]
    assert loaded["2026-02-03"] == []


def test_closing_rows_writes_no_other_row(spark, store):
    before = spark_rows(store.read())
    closes = store.current().where("email = '7@x.example'").select("surrogate_key", F.lit("2026-02-03").cast("date").alias("end_date"))
    assert store.close_out("closing", closes) and not store.close_out("closing", closes)
    assert rows_written(store, store.commits()[-1]) == {"close": 1}
    changed = spark_rows(store.read()) - before
    assert [(row[4], row[-1]) for row in changed] == [("7@x.example", 0)] and store.current().count() == 199


def test_two_merges_at_once_are_both_recorded(spark, store, monkeypatch):
    mine = records(spark, [(0, 900, "5@x.example", "2026-01-02", "2026-02-02"), (0, 901, "new@x.example", "2026-01-02", "2026-02-02")])
    other = records(spark, [(1, 900, "5@x.example", "2026-01-03", "2026-02-02")])
    write, rival = DimensionStore._write, DimensionStore(spark, store.root)

    def overtaken(self, changes, days=1):
        written = write(self, changes, days)
        if self is store and not rival.has("other"):
            rival.merge("other", other, "2026-02-02")
        return written

    monkeypatch.setattr(DimensionStore, "_write", overtaken)
    assert store.merge("mine", mine, "2026-02-02")
    assert [c["batch"] for c in store.commits()][-2:] == ["other", "mine"]
    assert [(r.data_cadastro.day, r.partition) for r in store.current().where("email = '5@x.example'")
            .withColumn("partition", F.lit(1)).collect()] == [(3, 1)]
    assert store.read().count() == 203 and store.current().count() == 201
    after = spark_rows(store.read())
    assert not store.merge("mine", mine, "2026-02-02") and not rival.merge("other", other, "2026-02-02")
    assert spark_rows(rival.read()) == after


def test_folding_changes_no_row_and_is_repeated_now_and_then(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_AFTER", 2)
    for day in range(2, 9):
        batch = [(0, 1000 * day + k, f"{k}@x.example", f"2026-01-{day:02}", f"2026-02-{day:02}") for k in range(200)]
        before = spark_rows(store.read())
        store.merge(f"day {day}", records(spark, batch), f"2026-02-{day:02}")
        assert sum((before - spark_rows(store.read())).values()) == 200
    assert sum(c["batch"] is None for c in store.commits()) >= 2
    before = spark_rows(store.read())
    store.fold()
    assert spark_rows(store.read()) == before and store.current().count() == 200 and store.read().count() == 1600


def test_messages_gained_on_merged_days_are_merged_later(spark, workspace):
    rows = [(0, 1, "a@x.example", "2026-01-01", "2026-02-01"), (0, 3, "b@x.example", "2026-01-01", "2026-02-02")]
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(None)
    replay_log_by_day(store, log_of(spark, rows), workspace)
    grown = log_of(spark, rows + [(1, 1, "a@x.example", "2026-01-05", "2026-02-01")])
    for _ in range(2):
        after = replay_log_by_day(store, grown, workspace)
        assert after.count() == 3 and {(r.email, r.data_cadastro.day) for r in store.current().collect()} == {("a@x.example", 5), ("b@x.example", 1)}


def test_a_text_is_written_once(spark, workspace):
    assert write_text(spark, f"{workspace}/one", "first") and not write_text(spark, f"{workspace}/one", "second")
    assert read_text(spark, f"{workspace}/one") == "first"


def test_changes_are_written_in_small_tasks(spark, store, monkeypatch):
    names = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    before, seen = [spark.conf.get(name, None) for name in names], []

    class Watched:
        def __init__(self, session):
            self.tasks = small_tasks(session)

        def __enter__(self):
            self.tasks.__enter__()
            seen.append([spark.conf.get(name) for name in names])

        def __exit__(self, *error):
            return self.tasks.__exit__(*error)

    monkeypatch.setattr(store_module, "small_tasks", Watched)
    store.merge("second", records(spark, [(0, 900, "5@x.example", "2026-01-02", "2026-02-02")]), "2026-02-02")
    assert seen == [["8m", "200"]] and [spark.conf.get(name, None) for name in names] == before
    with pytest.raises(ValueError), small_tasks(spark):
        raise ValueError
    assert [spark.conf.get(name, None) for name in names] == before


def tasks_of(df):
    return len(df.groupBy(F.spark_partition_id()).agg(F.max(df.columns[0])).collect())


def test_a_larger_table_is_written_by_more_tasks(spark):
    def table(rows):
        return spark.range(rows).select(F.uuid().alias("key"), (F.col("id") % 3).alias("day"))

    with small_tasks(spark):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
        few, many = (tasks_of(by_folder(table(rows), 3, "key", "day")) for rows in (1_000, 200_000))
    assert few <= int(spark.conf.get("spark.sql.shuffle.partitions")) < many


def test_many_rows_are_closed_in_many_tasks(spark, store, monkeypatch):
    store.merge("second", records(spark, [(0, 1000 + k, f"{k}@x.example", "2026-01-02", "2026-02-02") for k in range(100)]), "2026-02-02")
    before, usual = spark_rows(store.read()), tasks_of(store.current())
    monkeypatch.setattr(store_module, "TASK_ROWS", 10)
    assert spark_rows(store.read()) == before and len(before) == 300
    assert usual <= int(spark.conf.get("spark.sql.shuffle.partitions")) < tasks_of(store.current()) <= 40
