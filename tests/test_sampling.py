"""Change-feed sampling: determinism, exact pool tuples, uniformity and the known/new mix."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from helpers import spark_rows
from scdflow.operators import sampling
from scdflow.plans import producer_jobs
from scdflow.sources.tables import read_table


def test_dense_index_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k")).repartition(13)
    idx = [r["idx"] for r in sampling.dense_index(df, ["k"]).collect()]
    assert sorted(idx) == list(range(5000))


def test_resample_is_deterministic_exact_and_uniform(spark, data_root):
    tables = f"{data_root}/sf0.01"
    n = 20_000
    a = producer_jobs.resample_changes(spark, tables, n=n, seed=11)
    b = producer_jobs.resample_changes(spark, tables, n=n, seed=11)
    assert spark_rows(a) == spark_rows(b)
    pool = {r["email"]: tuple(r) for r in producer_jobs.known_pool(read_table(spark, tables, "client_dim")).collect()}
    rows = a.collect()
    assert len(rows) == n and sorted(r["slot"] for r in rows) == list(range(n))
    assert all((r["email"], r["nome"], r["sobrenome"], r["idade"]) == pool[r["email"]] for r in rows)
    counts = Counter(r["email"] for r in rows)
    mean = n / len(pool)
    sd = (mean * (1 - 1 / len(pool))) ** 0.5
    assert all(abs(counts.get(e, 0) - mean) <= 6 * sd for e in pool)
    days = Counter(r["data_cadastro"] for r in rows)
    span = (dt.date(2026, 4, 1) - dt.date(2026, 1, 1)).days + 1
    assert set(days) <= {dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(span)}
    dmean, dsd = n / span, (n / span * (1 - 1 / span)) ** 0.5
    assert all(abs(days.get(dt.date(2026, 1, 1) + dt.timedelta(i), 0) - dmean) <= 6 * dsd for i in range(span))


def test_mix_uses_distinct_prospects_in_order(spark, data_root):
    tables = f"{data_root}/sf0.01"
    n, p = 400, 0.3
    feed = producer_jobs.mix_change_feed(spark, tables, n=n, p=p, seed=5).collect()
    known = [r for r in feed if r["source"] == "known"]
    new = sorted((r for r in feed if r["source"] == "new"), key=lambda r: r["slot"])
    sd = (n * p * (1 - p)) ** 0.5
    assert abs(len(known) - n * p) <= 6 * sd
    prospects = read_table(spark, tables, "prospects").orderBy("prospect_id").collect()
    assert [r["email"] for r in new] == [r["email"] for r in prospects[: len(new)]]
    assert len(feed) == n
