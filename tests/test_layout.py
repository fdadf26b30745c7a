"""Layouts of the stored dimension: results stay the same, and less is read or moved."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from scdflow.operators import rekey, scd2, validation
from scdflow.plans import layout_jobs, merge_jobs
from scdflow.sources import layout
from scdflow.sources.tables import read_table


def rows_scanned(df):
    """How many rows a filter's scan takes from the row groups that it can't skip."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture()
def dim(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "client_dim")


def test_only_the_batch_is_shuffled_to_a_bucketed_dimension(spark, data_root, workspace):
    tables = f"{data_root}/odd"
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = layout_jobs.superseded_from_buckets(spark, tables, bucket_rows=100, workspace=workspace)
        assert spark_rows(found) == spark_rows(merge_jobs.superseded_rows(spark, tables))
        dim = read_table(spark, tables, "client_dim")
        buckets = -(-dim.count() // 100)
        again = layout.open_bucketed(spark, spark.read.parquet(f"{workspace}/dim").schema, "email", buckets, f"{workspace}/dim")
        batch = validation.valid_records(merge_jobs.day_messages(read_table(spark, tables, "crm_topic"), "2026-02-01"))
        for df in (found, scd2.superseded_rows(again, batch, "2026-02-01")):
            join = df._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1]
            dimension_side = join[:join.index("FileScan")]
            assert "bucketed_" in join[join.index("FileScan"):].split("\n")[0] and "Exchange" not in dimension_side
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_rekeying_shuffles_whole_rows_once(dim):
    found = rekey.rekeyed(dim)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_a_search_skips_row_groups_without_the_email(spark, dim, workspace):
    layout.write_with_bloom_filter(dim.repartition(20, "surrogate_key"), "email", 2000, f"{workspace}/dim")
    email = dim.groupBy("email").count().where("count = 1").agg(F.min("email")).first()[0]
    found = spark.read.parquet(f"{workspace}/dim").where(F.col("email") == email)
    assert found.count() == 1 and rows_scanned(found) < dim.count() / 4


def test_filters_on_either_column_skip_most_files(spark, dim, workspace):
    layout.write_z_ordered(dim, ("nome", "effective_date"), 64, f"{workspace}/dim")
    stored = spark.read.parquet(f"{workspace}/dim")
    assert spark_rows(stored) == spark_rows(dim)
    name = dim.groupBy("nome").count().orderBy("count", "nome").first()[0]
    for condition in (F.col("nome") == name, F.col("effective_date") == dt.date(2026, 1, 20)):
        assert rows_scanned(stored.where(condition)) < dim.count() / 3


def test_numbers_keep_the_order_of_texts(spark):
    texts = ["", "A", "Ana", "Ana B", "Anab", "Zoe", "a", "É"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    numbers = [r[0] for r in df.select(layout.as_number("t", df.schema["t"].dataType)).collect()]
    assert numbers == sorted(numbers) and len(set(numbers)) == len(texts)
