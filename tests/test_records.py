"""Payload validation and serialization on hand-written messages (all made up for the tests)."""

import json

import pytest

from scdflow.functions.records import classify_payloads, encode_utf8, serialize_record

GOOD = {"nome": "Ana", "sobrenome": "Lima", "idade": 30, "email": "a@x.example", "data_cadastro": "2026-02-03"}


def payload(**changes):
    obj = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj).encode()


CASES = [
    (payload(), None),
    (None, "null_payload"),
    (b"\xff\xfe{}", "not_utf8"),
    (b"", "not_json"),
    (b"{\"nome\": ", "not_json"),
    (payload() + b" trailing", "not_json"),
    (b"[1, 2]", "not_object"),
    (b"\"text\"", "not_object"),
    (payload(email=...), "bad_email"),
    (payload(email=None), "bad_email"),
    (payload(email=7), "bad_email"),
    (payload(data_cadastro="2026-02-30"), "bad_date"),
    (payload(data_cadastro="15/02/2026"), "bad_date"),
    (payload(data_cadastro="2026-2-5"), "bad_date"),
    (payload(data_cadastro=""), "bad_date"),
    (payload(data_cadastro=...), "bad_date"),
    (payload(idade="34"), "bad_type"),
    (payload(idade=34.5), "bad_type"),
    (payload(idade=2**31), "bad_type"),
    (payload(nome=5), "bad_type"),
    (payload(idade=None), None),
    (payload(idade=...), None),
    (payload(extra="x"), None),
    (payload(email=""), None),
    (payload(idade=-(2**31)), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("t", 0, i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, msg_offset BIGINT, value BINARY")
    return {r["msg_offset"]: r for r in classify_payloads(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_first_failing_reason(classified, i):
    assert classified[i]["reason"] == CASES[i][1]


def test_text_kept_as_decoded(spark):
    raw = b'{"nome": " \\u00c2ngela\\t", "sobrenome": "A\xcc\x81", "email": " X@Y ", "data_cadastro": "2026-01-01"}'
    df = spark.createDataFrame([("t", 0, 0, raw)], "topic STRING, partition INT, msg_offset BIGINT, value BINARY")
    r = classify_payloads(df).collect()[0]
    assert r["reason"] is None
    assert r["nome"] == " Ângela\t"
    assert r["sobrenome"] == "Á"
    assert r["email"] == " X@Y "


def test_serialized_records_round_trip(spark):
    rows = [("Ana", None, None, "a@x", "2026-01-02"), (" Zé ", "Ü", 7, "b@x", "2026-12-31")]
    df = spark.createDataFrame(rows, "nome STRING, sobrenome STRING, idade INT, email STRING, d STRING")
    df = df.selectExpr("*", "to_date(d) AS data_cadastro")
    out = df.select(encode_utf8(serialize_record()).alias("value"))
    out = out.selectExpr("'t' AS topic", "0 AS partition", "CAST(0 AS BIGINT) AS msg_offset", "value")
    back = [r.asDict() for r in classify_payloads(out).collect()]
    assert [b["reason"] for b in back] == [None, None]
    assert [(b["nome"], b["sobrenome"], b["idade"], b["email"]) for b in back] == [r[:4] for r in rows]
    first = json.loads(df.select(serialize_record().alias("p")).collect()[0]["p"])
    assert set(first) == {"nome", "sobrenome", "idade", "email", "data_cadastro"} and first["idade"] is None
