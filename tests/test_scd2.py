"""The versioning rule on hand-built cases, and agreement of the stepwise and one-plan merges.

All customers, emails and messages below are made up for the tests.
"""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import spark_rows
from scdflow.functions.keys import message_key
from scdflow.operators import scd2
from scdflow.plans.store import DimensionStore
from scdflow.spec import DIM_SCHEMA, OPEN_END

D = dt.date(2026, 3, 10)
T = "crm.clientes.cadastro"
RECORD_SCHEMA = (
    "topic STRING, partition INT, msg_offset BIGINT, ts TIMESTAMP, nome STRING, sobrenome STRING, "
    "idade INT, email STRING, data_cadastro DATE"
)


def d(s):
    return dt.date.fromisoformat(s)


def ts(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def stored_rows():
    e = d("2026-02-01")
    return [
        ("c1", "Ana", "Lima", 30, "k1", d("2026-01-10"), e, OPEN_END, 1),
        ("c2", "Bia", "Costa", 40, "k2", d("2026-02-01"), e, OPEN_END, 1),
        ("c3", "Caio", "Reis", 25, "k3", d("2026-01-05"), e, OPEN_END, 1),
        ("c6", "Davi", "Melo", 50, "k6", d("2026-01-07"), e, OPEN_END, 1),
        ("c7", "Eva", "Dias", None, "k7", d("2026-01-02"), d("2026-01-20"), e, 0),
        ("c8a", "Gil", "Paz", 33, "k8", d("2026-01-10"), e, OPEN_END, 1),
        ("c8b", "Gil", "Paz", 33, "k8", d("2026-01-20"), e, OPEN_END, 1),
        ("c9", "Ivo", "Sa", 61, "k9", d("2026-02-01"), e, OPEN_END, 1),
    ]


def batch_rows():
    t = ts(D)
    return [
        (T, 0, 100, t, "Ana", "Lima", 31, "k1", d("2026-01-15")),
        (T, 0, 101, t, "Bia", "Costa", 41, "k2", d("2026-01-20")),
        (T, 0, 102, t, "Caio", "Reis", 25, "k3", d("2026-01-05")),
        (T, 0, 103, t, "Fia", "Rua", None, "k4", d("2026-01-01")),
        (T, 1, 104, t, "Fia", "Rua", 20, "k4", d("2026-01-03")),
        (T, 0, 10, t, "Hugo", "Lobo", 1, "k5", d("2026-01-09")),
        (T, 0, 20, t, "Hugo", "Lobo", 2, "k5", d("2026-01-09")),
        (T, 0, 105, t, "Gil", "Paz", 34, "k8", d("2026-01-15")),
        (T, 0, 106, t, "Ivo", "Sa", 62, "k9", d("2026-01-01")),
        (T, 0, 107, t, "Ivo", "Sa", 62, "k9", d("2026-01-01")),
        (T, 0, 108, t, "Ana", "Lima", 31, "K1", d("2026-01-01")),
    ]


def key(p, o):
    return f"{T}:{p}:{o}"


def expected():
    e = d("2026-02-01")
    stored = [
        ("c1", "Ana", "Lima", 30, "k1", d("2026-01-10"), e, D, 0),
        ("c2", "Bia", "Costa", 40, "k2", d("2026-02-01"), e, OPEN_END, 1),
        ("c3", "Caio", "Reis", 25, "k3", d("2026-01-05"), e, D, 0),
        ("c6", "Davi", "Melo", 50, "k6", d("2026-01-07"), e, OPEN_END, 1),
        ("c7", "Eva", "Dias", None, "k7", d("2026-01-02"), d("2026-01-20"), e, 0),
        ("c8a", "Gil", "Paz", 33, "k8", d("2026-01-10"), e, D, 0),
        ("c8b", "Gil", "Paz", 33, "k8", d("2026-01-20"), e, OPEN_END, 1),
        ("c9", "Ivo", "Sa", 61, "k9", d("2026-02-01"), e, OPEN_END, 1),
    ]
    new = {
        (0, 100): (OPEN_END, 1),
        (0, 101): (D, 0),
        (0, 102): (OPEN_END, 1),
        (0, 103): (D, 0),
        (1, 104): (OPEN_END, 1),
        (0, 10): (D, 0),
        (0, 20): (OPEN_END, 1),
        (0, 105): (D, 0),
        (0, 106): (D, 0),
        (0, 107): (D, 0),
        (0, 108): (OPEN_END, 1),
    }
    rows = list(stored)
    for t, p, o, _, nome, sob, idade, email, dc in batch_rows():
        end, cur = new[(p, o)]
        rows.append((key(p, o), nome, sob, idade, email, dc, D, end, cur))
    return rows


def frames(spark):
    dim = spark.createDataFrame(stored_rows(), DIM_SCHEMA)
    batch = spark.createDataFrame(batch_rows(), RECORD_SCHEMA)
    return dim, batch


def with_readable_keys(spark, rows):
    """Expected rows with new-version keys computed the way the merge computes them."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, DIM_SCHEMA)
    parts = F.split("surrogate_key", ":")
    is_msg = F.size(parts) == 3
    return df.withColumn(
        "surrogate_key",
        F.when(is_msg, message_key(parts[0], parts[1].cast("int"), parts[2].cast("bigint"))).otherwise(
            F.col("surrogate_key")
        ),
    )


def test_merge_batch_follows_rule(spark):
    dim, batch = frames(spark)
    got = spark_rows(scd2.merge_batch(dim, batch, D))
    assert got == spark_rows(with_readable_keys(spark, expected()))


def test_replay_of_one_batch_equals_merge(spark):
    dim, batch = frames(spark)
    got = spark_rows(scd2.replay(dim, batch))
    assert got == spark_rows(with_readable_keys(spark, expected()))


def test_store_merge_is_one_commit_and_rerun_changes_nothing(spark, workspace):
    dim, batch = frames(spark)
    store = DimensionStore(spark, f"{workspace}/dim")
    store.initialize(dim)
    assert store.merge(D.isoformat(), batch, D)
    first = spark_rows(store.read())
    assert not store.merge(D.isoformat(), batch, D)
    assert spark_rows(store.read()) == first == spark_rows(with_readable_keys(spark, expected()))


def test_superseded_rows_and_close_out(spark):
    dim, batch = frames(spark)
    sup = {r["surrogate_key"]: r for r in scd2.superseded_rows(dim, batch, D).collect()}
    assert set(sup) == {"c1", "c3", "c8a"}
    assert sup["c1"]["msg_offset"] == 100 and sup["c1"]["end_date"] == D
    closed = scd2.close_out(dim, scd2.superseded_rows(dim, batch, D), D).collect()
    assert {r["surrogate_key"] for r in closed} == {"c1", "c3", "c8a"}
    assert all(r["is_current"] == 0 and r["end_date"] == D for r in closed)


def test_late_arrivals_lists_only_demoted_winners(spark):
    dim, batch = frames(spark)
    late = {(r["email"], r["msg_offset"]) for r in scd2.late_arrivals(dim, batch).collect()}
    assert late == {("k2", 101), ("k8", 105), ("k9", 107)}


def random_feed(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2026, 3, 1) + dt.timedelta(days=rng.randrange(4))
        rows.append(
            (T, rng.randrange(2), 1000 + i, ts(day, rng.randrange(24)), "N", "S", rng.randrange(3),
             f"k{rng.randrange(5)}", dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(6)))
        )
    return rows


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 40))
def test_replay_equals_stepwise_merges(spark, seed, n):
    records = spark.createDataFrame(random_feed(seed, n), RECORD_SCHEMA)
    dim = spark.createDataFrame(stored_rows(), DIM_SCHEMA)
    staged = scd2.with_batch_day(records)
    days = sorted({r["batch_day"] for r in staged.select("batch_day").distinct().collect()})
    state = dim
    for day in days:
        state = scd2.merge_batch(state, staged.where(staged.batch_day == day).drop("batch_day"), day)
        state = spark.createDataFrame(state.collect(), DIM_SCHEMA)
    assert spark_rows(scd2.replay(dim, records)) == spark_rows(state)


def test_rank_versions_numbers_without_ties(spark):
    _, batch = frames(spark)
    ranked = scd2.rank_versions(scd2.with_batch_day(batch)).where("email = 'k5'").collect()
    assert {(r["msg_offset"], r["version_rank"], r["is_latest"]) for r in ranked} == {(20, 0, True), (10, 1, False)}
