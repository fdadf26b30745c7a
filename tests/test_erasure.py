"""Erased customers are gone from archive and dimension, and everything else is as it was."""

import json

import pytest
from pyspark.sql import functions as F

from scdflow.plans.erasure_jobs import DEFAULT_EMAILS, erase_customers, erase_from_archive, is_listed, stored_records


def test_only_listed_elements_go(spark):
    # Made-up objects: odd spellings of one email, values that aren't records, and an unreadable text.
    texts = {
        "a": '[{"email": " ANA@x.example ", "n": 1}, {"email": "bo@x.example", "z": 30.0, "a": [1, null, "\\u00e9\\"q"]}, 7, "ana@x.example", null, 1.50]',
        "b": '[{"email": "ana@x.example"}]',
        "c": '[{"email": "ana@x.example"}',
        "d": '[{"email": ["ana@x.example"]}, [{"email": "ana@x.example"}], {}]',
        "e": "[]",
    }
    objects = spark.createDataFrame([(k, v.encode()) for k, v in texts.items()], "path string, content binary")
    got = {r.path: r for r in erase_from_archive(objects, ("Ana@X.example",)).collect()}
    assert json.loads(got["a"].content) == json.loads(texts["a"])[1:] and (got["a"].erased, got["a"].kept) == (1, 5)
    assert (got["b"].content, got["b"].erased, got["b"].kept) == ("[]", 1, 0)
    assert tuple(got["c"])[1:] == (False, None, None, None)
    assert json.loads(got["d"].content) == json.loads(texts["d"]) and got["d"].erased == 0
    assert tuple(got["e"])[1:] == (True, "[]", 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_and_dimension_are_rewritten(spark, data_root, workspace, folder):
    tables = f"{data_root}/{folder}"
    listed = lambda email: isinstance(email, str) and email.strip().lower() in DEFAULT_EMAILS
    got = {r.path: r for r in erase_customers(spark, tables, workspace=workspace).collect()}
    objects = spark.read.parquet(f"{tables}/bronze_objects.parquet").collect()
    assert len(got) == len(objects)
    for stored in objects:
        new = got[stored.path]
        if new.readable:
            before = json.loads(bytes(stored.content))
            after = [e for e in before if not (isinstance(e, dict) and listed(e.get("email")))]
            assert json.loads(new.content) == after and (new.erased, new.kept) == (len(before) - len(after), len(after))
    unreadable = spark.read.parquet(f"{workspace}/unreadable")
    assert {r.path for r in unreadable.select("path").collect()} == {p for p, r in got.items() if not r.readable}
    dim = spark.read.parquet(f"{tables}/client_dim.parquet").select("surrogate_key", "email").collect()
    kept = spark.read.parquet(f"{workspace}/dimension").select("surrogate_key").collect()
    assert sorted(r[0] for r in kept) == sorted(r.surrogate_key for r in dim if not listed(r.email))


def test_an_export_parses_each_message_once(spark, data_root):
    log, objects, dim, prospects = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("crm_topic", "bronze_objects", "client_dim", "prospects"))
    found = stored_records(log, objects, dim, prospects).where(is_listed(F.col("email"), DEFAULT_EMAILS))
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
    # One parse of a message's text is named three times in a plan, whose tasks then share it.
    assert sum(line.count("parsejson") for line in plan.splitlines() if "text#" in line) == 3
