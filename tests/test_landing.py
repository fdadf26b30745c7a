"""Landing reads its rows once, and says which folders it wrote."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import spark_rows
from scdflow.plans import bronze_jobs, merge_jobs, producer_jobs
from scdflow.sources import bronze
from scdflow.sources.tables import create_dimension_if_absent, read_table

MESSAGES = "topic string, partition int, msg_offset long, ts timestamp, value binary"


def landing(spark, rows):
    return bronze.landing_rows(spark.createDataFrame(rows, MESSAGES), F.col("ts"), "b1")


def test_rows_are_read_once_and_every_folder_is_marked(spark, workspace):
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        read.add(1)
        return value

    days = [dt.datetime(2026, 2, d, 12, tzinfo=dt.timezone.utc) for d in (1, 2, 2)]
    rows = landing(spark, [("t", 0, i, day, b"{}") for i, day in enumerate(days)])
    folders = bronze.land(rows.withColumn("payload_bytes", counted("payload_bytes")), workspace)
    assert read.value == 3
    assert sorted(f.rsplit("/", 2)[1] for f in folders) == ["day=1", "day=2"]
    assert bronze.read_bronze(spark, workspace).count() == 3


def test_landing_nothing(spark, workspace):
    assert bronze.land(landing(spark, []), workspace) == []
    assert bronze.land(landing(spark, [("t", 0, 1, None, b"")]).filter("false"), workspace) == []


def test_archive_schema_counts_fields(spark, data_root):
    tables = f"{data_root}/sf0.001"
    present, nulls = {}, {}
    for (content,) in read_table(spark, tables, "bronze_objects").select("content").collect():
        try:
            records = json.loads(bytes(content))
        except ValueError:
            continue
        for record in records:
            for field, value in record.items() if isinstance(record, dict) else ():
                present[field] = present.get(field, 0) + 1
                nulls[field] = nulls.get(field, 0) + (value is None)
    found = {r.field: r for r in bronze_jobs.archive_schema_inference(spark, tables).collect()}
    assert {f: (r.present, r.nulls) for f, r in found.items()} == {f: (present[f], nulls[f]) for f in present}
    assert found["email"].inferred_type == "STRING"


def test_existing_dimension_stays_and_a_missing_one_is_created_empty(spark, data_root, workspace):
    tables = f"{data_root}/sf0.001"
    stored = read_table(spark, tables, "client_dim")
    assert spark_rows(merge_jobs.dim_create_if_absent(spark, tables)) == spark_rows(stored)
    assert create_dimension_if_absent(spark, f"{workspace}/dim") and not create_dimension_if_absent(spark, f"{workspace}/dim")
    created = spark.read.parquet(f"{workspace}/dim")
    assert created.count() == 0 and created.dtypes == stored.select(*created.columns).dtypes


def test_change_feed_messages_hold_known_customers_and_prospects(spark, data_root, workspace):
    tables = f"{data_root}/sf0.001"
    log = read_table(spark, tables, "crm_topic").filter("topic = 'crm.clientes.cadastro' and partition = 0")
    last = log.agg(F.max("offset")).first()[0]
    rows = sorted(producer_jobs.generate_change_feed(spark, tables, n=40, workspace=workspace).collect(), key=lambda r: r.msg_offset)
    assert [r.msg_offset for r in rows] == list(range(last + 1, last + 41)) and all(r.key is None for r in rows)
    people = [read_table(spark, tables, t) for t in ("client_dim", "prospects")]
    people = {tuple(r) for t in people for r in t.select("nome", "sobrenome", "idade", "email").collect()}
    records = [json.loads(bytes(r.value)) for r in rows]
    assert all(set(r) == {"nome", "sobrenome", "idade", "email", "data_cadastro"} for r in records)
    assert all((r["nome"], r["sobrenome"], r["idade"], r["email"]) in people for r in records)
