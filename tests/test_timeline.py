"""Restating a late batch equals merging the rebuilt histories batch by batch."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scdflow.operators.timeline import _next_days, base_daily, restate
from scdflow.plans.timeline_jobs import dim_restatement
from scdflow.spec import DIM_SCHEMA, OPEN_END

LATE, TRUE = dt.date(2026, 1, 20), dt.date(2026, 1, 15)


def merged_again(rows):
    """The restated rows by surrogate key, one batch after the other."""
    by_email, out = defaultdict(list), {r["surrogate_key"]: tuple(r) for r in rows}
    for r in rows:
        by_email[r["email"]].append(r)
    for versions in by_email.values():
        if all(r["effective_date"] != LATE for r in versions):
            continue
        batches, current = defaultdict(list), None
        for r in versions:
            batches[TRUE if r["effective_date"] == LATE else r["effective_date"]].append(r)

        def put(r, day, end, is_current):
            out[r["surrogate_key"]] = (*tuple(r)[:6], day, end, is_current)

        for day in sorted(batches):
            winner = max(batches[day], key=lambda r: (r["data_cadastro"], r["effective_date"], r["end_date"], r["surrogate_key"]))
            for r in batches[day]:
                put(r, day, day, 0)
            if current is None or winner["data_cadastro"] >= current[0]["data_cadastro"]:
                if current:
                    put(*current, day, 0)
                put(winner, day, OPEN_END, 1)
                current = winner, day
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatement_equals_merging_again(spark, data_root, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/client_dim.parquet").select(*DIM_SCHEMA.names).collect()
    got = {r["surrogate_key"]: tuple(r) for r in dim_restatement(spark, f"{data_root}/{folder}").collect()}
    assert got == merged_again(stored)


def test_late_batch_no_longer_cuts_the_version_after_it(spark):
    def row(key, registered, start, end, current):
        return (key, "Ana", "Lima", 30, "ana@example.com", registered, start, end, current)

    day = [dt.date(2026, 1, d) for d in range(1, 32)]
    stored = [
        row("a", day[0], day[0], day[17], 0),
        row("b", day[9], day[17], LATE, 0),
        row("c", day[9], LATE, OPEN_END, 1),
    ]
    got = {r["surrogate_key"]: tuple(r)[6:] for r in restate(spark.createDataFrame(stored, DIM_SCHEMA), LATE, TRUE).collect()}
    assert got == {"a": (day[0], TRUE, 0), "c": (TRUE, day[17], 0), "b": (day[17], OPEN_END, 1)}


def test_customer_base_of_an_empty_dimension(spark):
    assert base_daily(spark.createDataFrame([], DIM_SCHEMA)).collect() == []


def test_only_days_that_come_to_be_the_next_are_kept(spark):
    day = [dt.date(2026, 1, d) for d in range(1, 32)]

    def steps(known):
        days = spark.createDataFrame([(sorted(known, reverse=True),)], "days array<struct<valid_from:date,since:date>>")
        return [(r.valid_from.day, r.known_from.day, r.next.day) for r in days.select(F.inline(_next_days(F.col("days")))).collect()]

    assert sorted(steps([(d, day[30]) for d in day])) == [(d, 31, d + 1) for d in range(1, 31)]
    assert sorted(steps([(day[0], day[0]), (day[1], day[9]), (day[2], day[4]), (day[3], day[7])])) == [(1, 5, 3), (1, 10, 2), (2, 10, 3), (3, 8, 4)]
