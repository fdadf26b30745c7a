"""Restarts, retries and reruns: every message lands and merges once, whatever happens in between.

All customers and messages here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck, duck_rows, spark_rows
from scdflow.functions.records import classify_payloads
from scdflow.operators import validation
from scdflow.operators.dimension import integrity_check
from scdflow.operators.sampling import resample_changes
from scdflow.plans import ingest_jobs, merge_jobs
from scdflow.plans.bronze_jobs import classified_elements
from scdflow.plans.store import DimensionStore
from scdflow.sources import bronze
from scdflow.sources.tables import read_table
from scdflow.spec import TOPIC_SCHEMA, DimensionSpec
from scdflow.streaming import ingest_stream
from scdflow.streaming.source import batch_time, kafka_starting_offsets, run_to_end

POSITION = ["topic", "partition", "msg_offset"]


def log_of(spark, rows):
    """A log of ``(partition, offset, email, registration day, timestamp day)``."""
    payload = lambda email, day: json.dumps({"nome": "Ana", "sobrenome": "S", "idade": 30, "email": email, "data_cadastro": day}).encode()
    stamp = lambda day: dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, bytearray(payload(e, reg)), "t", p, o, stamp(day), 0) for p, o, e, reg, day in rows], TOPIC_SCHEMA)


def test_a_stream_over_a_folder_lands_interleaved_offsets_once(spark, data_root, workspace):
    log = read_table(spark, f"{data_root}/sf0.001", "crm_topic")
    even = F.col("offset") % 2 == 0
    table, ledger, root, checkpoint = (f"{workspace}/{n}" for n in ("crm_topic.parquet", "ledger", "bronze", "checkpoint"))
    log.where(even).repartition(3).write.parquet(table)
    run_to_end(ingest_stream.start_ingest(spark, table, ledger, root, checkpoint))
    log.where(~even).repartition(3).write.mode("append").parquet(table)
    for _ in range(2):
        run_to_end(ingest_stream.start_ingest(spark, table, ledger, root, checkpoint))
    landed = bronze.read_bronze(spark, root).select(*POSITION, "payload_bytes")
    assert spark_rows(landed) == spark_rows(log.select("topic", "partition", "offset", "value"))


def test_a_micro_batch_repeated_after_midnight_lands_once(spark, workspace):
    log = log_of(spark, [(0, k, f"{k}@x.example", "2026-01-01", "2026-02-01") for k in range(20)])
    ledger, root, checkpoint = f"{workspace}/ledger", f"{workspace}/bronze", f"{workspace}/checkpoint"
    os.makedirs(f"{checkpoint}-times")
    with open(f"{checkpoint}-times/7", "w") as f:  # the first attempt's time, a day that is over
        f.write("2026-02-03T23:59:59+00:00")
    ingest_jobs.create_ledger_if_absent(spark, ledger)
    for _ in range(2):
        ingest_stream.land_micro_batch(log, 7, root, ledger, checkpoint)
    landed = bronze.read_bronze(spark, root)
    assert landed.count() == 20 and {(r.month, r.day) for r in landed.select("month", "day").collect()} == {(2, 3)}
    assert batch_time(spark, checkpoint, 8) == batch_time(spark, checkpoint, 8)


def test_kafka_starts_after_each_position_and_at_the_beginning_elsewhere():
    found = json.loads(kafka_starting_offsets({"t": {"0": 41}}, {"t": [0, 1], "u": [0]}))
    assert found == {"t": {"0": 42, "1": -2}, "u": {"0": -2}}


def records(spark, rows):
    return validation.valid_records(log_of(spark, rows))


def test_merging_in_any_order_loses_nothing_and_repeating_changes_nothing(spark, workspace):
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(None)
    first = records(spark, [(0, 1, "a@x.example", "2026-01-01", "2026-02-01"), (0, 2, "b@x.example", "2026-01-01", "2026-02-01")])
    second = records(spark, [(0, 3, "a@x.example", "2026-01-05", "2026-02-02"), (0, 4, "c@x.example", "2026-01-01", "2026-02-02")])
    assert store.merge("2026-02-02", second, "2026-02-02") and store.merge("2026-02-01", first, "2026-02-01")
    before = spark_rows(store.read())
    assert sum(before.values()) == 4 and store.current().count() == 3
    assert not store.merge("2026-02-01", first, "2026-02-01") and spark_rows(DimensionStore(spark, store.root).read()) == before


def test_a_second_dimension_with_other_columns(spark, workspace):
    spec = DimensionSpec(key="sku", sequence="listed_on", attributes=("title",), types=())
    rows = [("lamp", "A1", dt.date(2026, 1, 1), 1, 0, "t"), ("lamp, new", "A1", dt.date(2026, 1, 2), 2, 0, "t")]
    batch = spark.createDataFrame(rows, "title string, sku string, listed_on date, msg_offset long, partition int, topic string")
    store = DimensionStore(spark, f"{workspace}/items", spec)
    store.initialize(None)
    store.merge("first", batch, "2026-02-01")
    assert [(r.title, r.is_current) for r in store.read().orderBy("is_current").collect()] == [("lamp", 0), ("lamp, new", 1)]


PROSPECT_VERSIONS_SQL = """
WITH p AS (SELECT *, CAST(captured_at AS DATE) AS d,
                  row_number() OVER (PARTITION BY email, CAST(captured_at AS DATE) ORDER BY captured_at DESC, prospect_id DESC) = 1 AS wins
           FROM prospects),
n AS (SELECT email, d, lead(d) OVER (PARTITION BY email ORDER BY d) AS later FROM (SELECT DISTINCT email, d FROM p))
SELECT prospect_id, email, nome, sobrenome, idade, captured_at, d,
       CASE WHEN wins THEN coalesce(later, DATE '2149-06-06') ELSE d END, CAST(wins AND later IS NULL AS INTEGER)
FROM p JOIN n USING (email, d)
"""


def test_prospects_are_a_dimension_of_their_own(spark, data_root, workspace):
    tables = f"{data_root}/odd"
    found = merge_jobs.prospect_dimension(spark, tables, workspace)
    assert spark_rows(found.drop("version_key")) == duck_rows(duck(tables), PROSPECT_VERSIONS_SQL)
    assert found.select("version_key").distinct().count() == found.count()
    before = spark_rows(found)
    assert spark_rows(merge_jobs.prospect_dimension(spark, tables, workspace)) == before


def test_a_run_that_stopped_before_its_ledger_rows_is_not_merged_again(spark, workspace, monkeypatch):
    log = log_of(spark, [(k % 2, k, f"{k % 7}@x.example", "2026-01-01", "2026-02-01") for k in range(40)])
    store, ledger, root = DimensionStore(spark, f"{workspace}/dim"), f"{workspace}/ledger", f"{workspace}/bronze"
    store.initialize(None)
    with monkeypatch.context() as broken:
        broken.setattr(ingest_jobs, "ledger_rows", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            ingest_jobs.consume_and_merge(store, log, ledger, root, "2026-02-01 10:00:00")
    assert not ingest_jobs.consume_and_merge(store, log, ledger, root, "2026-02-01 11:00:00")
    newer = log.unionByName(log_of(spark, [(0, 100, "new@x.example", "2026-01-01", "2026-02-01")]))
    assert ingest_jobs.consume_and_merge(store, newer, ledger, root, "2026-02-01 10:00:00")
    assert store.read().count() == 41


def test_a_landed_batch_is_parsed_once(spark, workspace, monkeypatch):
    log = log_of(spark, [(0, k, f"{k}@x.example", "2026-01-01", "2026-02-01") for k in range(10)])
    store, merge, read = DimensionStore(spark, f"{workspace}/dim"), DimensionStore.merge, []
    store.initialize(None)

    def watched(self, batch_id, records, *more):
        read.extend(records.inputFiles())
        return merge(self, batch_id, records, *more)

    monkeypatch.setattr(DimensionStore, "merge", watched)
    assert ingest_jobs.consume_and_merge(store, log, f"{workspace}/ledger", f"{workspace}/bronze", "2026-02-01 10:00:00")
    assert read and all(path.endswith(".parquet") for path in read) and store.read().count() == 10


def test_draws_do_not_depend_on_the_partitioning(spark):
    pool = spark.createDataFrame([("n", "s", k, f"{k}@x.example") for k in range(500)], "nome string, sobrenome string, idade int, email string")
    draws = [spark_rows(resample_changes(pool.repartition(n), 100, "2026-03-01", 7)) for n in (1, 13)]
    assert draws[0] == draws[1]


RECORD = '{"nome":"Ana","sobrenome":"S","idade":30,"email":"a@x.example","data_cadastro":"2026-01-01"}'


@pytest.mark.parametrize("text, reason", [
    (RECORD, None), (f" {RECORD}\n", None), (RECORD + RECORD, "not_json"), (RECORD + "}", "not_json"), (f"{RECORD},{RECORD}", "not_json"),
    (RECORD + "]", "not_json"), ("", "not_json"), ("[1][2]", "not_json"), ("12", "not_object"), (RECORD.replace("30", "30.0"), "bad_type")])
def test_a_payload_is_exactly_one_json_value(spark, text, reason):
    row = classify_payloads(spark.createDataFrame([(bytearray(text.encode()),)], "value binary"), "value").first()
    assert row.reason == reason


def test_archived_elements_keep_their_json_types(spark):
    content = f"[{RECORD}, {RECORD.replace('30', '30.0')}]"
    objects = spark.createDataFrame([("a", bytearray(content.encode())), ("b", bytearray((content + "[1]").encode()))], "path string, content binary")
    assert {(r.path, r.position, r.reason) for r in classified_elements(objects).collect()} == {("a", 0, None), ("a", 1, "bad_type")}


def test_integrity_of_a_key_with_many_versions(spark):
    rows = spark.range(40_000).select(
        F.col("id").cast("string").alias("surrogate_key"), F.lit("n").alias("nome"), F.lit("s").alias("sobrenome"), F.lit(1).alias("idade"),
        F.lit("a@x.example").alias("email"), F.lit(dt.date(2026, 1, 1)).alias("data_cadastro"),
        F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("effective_date"),
        F.date_add(F.lit(dt.date(1990, 1, 1)), (F.col("id") + 1).cast("int")).alias("end_date"), F.lit(0).alias("is_current"))
    assert [r.rule for r in integrity_check(rows).collect()] == ["no_current"]
