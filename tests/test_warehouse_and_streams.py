"""Syncing a warehouse, streams without retries, published offsets, Kafka ranges and histories on two time axes.

All customers and messages here are made up for the tests.
"""

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from helpers import duck, duck_rows, spark_rows
from scdflow.operators import  rekey, timeline
from scdflow.plans import producer_jobs, warehouse_jobs
from scdflow.plans.merge_jobs import SCD2_MERGE_SQL
from scdflow.sources.kafka import range_options, unread_ranges
from scdflow.spec import DIM_SCHEMA, LEDGER_SCHEMA, TOPIC_SCHEMA
from scdflow.streaming import retry_stream
from scdflow.streaming.source import run_to_end


def test_the_staged_statements_bring_a_warehouse_up_to_date(spark, data_root, workspace):
    tables = f"{data_root}/odd"
    warehouse_jobs.warehouse_sync(spark, tables, workspace)
    want = duck_rows(duck(tables), SCD2_MERGE_SQL)
    con = duckdb.connect()
    con.execute(f"CREATE TABLE client_dim AS SELECT * FROM read_parquet('{tables}/client_dim.parquet')")
    for table in ("staged_close_outs", "staged_inserts"):
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{workspace}/{table}/*.parquet')")
    con.execute(warehouse_jobs.APPLY_CLOSE_OUTS)  # a first sync that broke off here
    for _ in range(2):
        con.execute(warehouse_jobs.APPLY_CLOSE_OUTS)
        con.execute(warehouse_jobs.ADD_INSERTS)
        assert duck_rows(con, "SELECT * FROM client_dim") == want


def test_retries_are_recognised_across_micro_batches_and_restarts(spark, workspace):
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [  # partition, offset, minutes, value; whether it passes
        (0, 1, 0, b"a", True), (0, 2, 1, b"b", True), (0, 3, 30, b"a", False), (1, 4, 31, b"a", True), (0, 5, 89, b"a", False),
        (0, 6, 150, b"a", True), (0, 7, 100, b"a", False), (0, 8, 150, None, True), (0, 9, 151, None, False), (0, 10, 211, b"b", True), (0, 11, 300, b"a", True)]
    log = spark.createDataFrame([(None, v, "t", p, o, start + dt.timedelta(minutes=m), 0) for p, o, m, v, _ in rows], TOPIC_SCHEMA)
    for cuts in ([12], [3, 6, 12], [2, 3, 4, 8, 9, 10, 12]):
        root = f"{workspace}/{len(cuts)}"
        for first, end in zip([0, *cuts], cuts):
            log.where((F.col("offset") >= first) & (F.col("offset") < end)).coalesce(1).write.mode("append").parquet(f"{root}/log")
            run_to_end(retry_stream.start_passing_on(spark, f"{root}/log", root, f"{root}/checkpoint"))
        passed = spark.read.schema(retry_stream.PASSED_SCHEMA).parquet(f"{root}/passed")
        assert sorted(r.msg_offset for r in passed.collect()) == [o for _, o, _, _, passes in rows if passes]
    remembered = spark.read.parquet(f"{root}/memory/batch=0000000006").where("partition = 0")
    assert {r.msg_offset for r in remembered.collect()} == {11}


def test_retries_are_found_beyond_a_bucket_of_offsets_with_little_shuffling(spark, monkeypatch):
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [("t", o % 2, o, start + dt.timedelta(minutes=o * 7 % 31 + 5 * o), None, bytes([o * o % 11])) for o in range(120)]  # made up for the test
    batch = spark.createDataFrame(rows, "topic string, partition int, msg_offset bigint, ts timestamp, key binary, value binary")
    known = retry_stream.known_messages(batch, spark.createDataFrame([], retry_stream.MEMORY_SCHEMA))
    expected, clock, last = set(), {}, {}
    for _, p, o, ts, _, value in rows:
        clock[p] = max(ts, clock.get(p, ts))
        if (p, value) in last and clock[p] - last[p, value] <= retry_stream.WINDOW:
            expected.add(o)
        last[p, value] = clock[p]
    assert 0 < len(expected) < 110
    for size in (7, 1000):
        monkeypatch.setattr(retry_stream, "OFFSET_BUCKET", size)
        found = retry_stream.retries(known, retry_stream.WINDOW)
        assert sorted(r.msg_offset for r in found.collect()) == sorted(expected)
    # Two for the messages, two for the one number kept of each bucket.
    assert found._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange hashpartitioning") <= 4


def test_publishing_again_continues_the_offsets(spark, data_root, workspace):
    offsets = [{r.msg_offset for r in producer_jobs.publish_prospects(spark, f"{data_root}/odd", workspace).collect()} for _ in range(2)]
    assert len(offsets[0]) == len(offsets[1]) and max(offsets[0]) + 1 == min(offsets[1])


def test_kafka_reads_what_lies_beyond_the_ledger(spark):
    when = dt.datetime(2026, 2, 1)
    ledger = spark.createDataFrame([("t", 0, 41, when), ("t", 0, 7, when), ("u", 0, 5, when)], LEDGER_SCHEMA)
    options = range_options(unread_ranges(ledger, {"t": [0, 1]}))
    assert {name: json.loads(text) for name, text in options.items()} == {
        "assign": {"t": [0, 1]}, "startingOffsets": {"t": {"0": 42, "1": -2}}, "endingOffsets": {"t": {"0": -1, "1": -1}}}
    assert json.loads(range_options({"t": {0: (42, 99)}})["endingOffsets"]) == {"t": {"0": 100}}


def dim_of(spark, rows):
    """Versions of one customer: ``(name, registration day, processing day)``, both in January 2026."""
    day = lambda n: dt.date(2026, 1, n)
    return spark.createDataFrame([(str(k), name, None, None, "a@x.example", day(reg), day(known), day(known), 0)
                                  for k, (name, reg, known) in enumerate(rows)], DIM_SCHEMA)


def test_a_late_version_changes_what_is_believed_from_its_day_on(spark):
    dim = dim_of(spark, [("Ana", 1, 2), ("Bia", 10, 11), ("Bia", 10, 12), ("Eva", 5, 20), ("Ana B", 1, 25)])
    rows = [[r.valid_from, r.valid_to, r.known_from, r.known_to] for r in timeline.bitemporal(dim).orderBy("valid_from", "known_from").collect()]
    end = 999
    assert [[d.day if d.year == 2026 else end for d in row] for row in rows] == [
        [1, end, 2, 11], [1, 10, 11, 20], [1, 5, 20, 25], [1, 5, 25, end], [5, 10, 20, end], [10, end, 11, end]]
    assert spark_rows(timeline.bitemporal(dim.unionByName(dim))) == spark_rows(timeline.bitemporal(dim))


def test_people_behind_a_shared_address_are_told_apart(spark):
    rows = [("Zoé", "A@x "), ("ZOE\u0301 ", "a@x"), ("Zoe", "a@x"), (None, "a@x"), ("Zoé", "B@x"), ("Ana", "b@x")]
    keys = [r[0] for r in spark.createDataFrame([(n, "S", e) for n, e in rows], "nome string, sobrenome string, email string")
            .select(rekey.customer_key(("a@X",))).collect()]
    assert [keys.index(key) for key in keys] == [0, 0, 2, 3, 4, 4]
