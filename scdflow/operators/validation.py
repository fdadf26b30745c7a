"""Turning log messages into typed change records, and reporting on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.functions.dates import utc_date
from scdflow.functions.records import (
    FIELD_TYPES,
    RECORD_FIELDS,
    classify_payloads,
    decode_utf8,
    fail_on_invalid,
    json_type,
    parse_json_text,
    strict_date,
)
from scdflow.sources.tables import spread
from scdflow.sources.topic import messages

RECORD_COLUMNS = ["topic", "partition", "msg_offset", "ts", "nome", "sobrenome", "idade", "email", "data_cadastro"]


def classify_messages(log: DataFrame) -> DataFrame:
    """Every message with its typed fields and ``reason`` (null when valid).

    Only the columns the records need are read, and a log arriving in fewer
    splits than there are cores is spread before the JSON work.
    """
    return classify_payloads(spread(messages(log).drop("key")), "value")


def parse_change_records(log: DataFrame, mode: str = "fail", quarantine_path: str | None = None) -> DataFrame:
    """Valid change records of a log, one row per message, retries included.

    ``mode="fail"`` raises on the first invalid message.  ``mode="set_aside"``
    writes every invalid message to ``quarantine_path`` (Parquet, with the
    first reason it fails) and returns the valid ones.
    """
    classified = classify_messages(log)
    if mode == "fail":
        return fail_on_invalid(classified).select(*RECORD_COLUMNS)
    if mode != "set_aside":
        raise ValueError(f"unknown mode {mode!r}")
    if quarantine_path is not None:
        quarantine_rows(classified).write.mode("overwrite").parquet(quarantine_path)
    return classified.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def valid_records(log: DataFrame) -> DataFrame:
    """Valid change records, silently skipping invalid messages (for reports)."""
    return classify_messages(log).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "msg_offset", F.col("value").alias("payload"), "reason"
    )


def quarantine_bad_messages(log: DataFrame) -> DataFrame:
    """Every message that is not a valid change record, with its first failing reason."""
    return quarantine_rows(classify_messages(log))


def payload_quality_daily(log: DataFrame) -> DataFrame:
    """Messages per topic, UTC day and outcome (``valid`` or the failure reason)."""
    classified = classify_messages(log)
    return (
        classified.select(
            "topic",
            utc_date("ts").alias("day"),
            F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"),
        )
        .groupBy("topic", "day", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def _objects(log: DataFrame) -> DataFrame:
    """Messages whose payload is valid UTF-8 holding one JSON object, as a variant."""
    parsed = messages(log).select(parse_json_text(decode_utf8("value")).alias("v"))
    return parsed.where(json_type(F.col("v")).startswith("OBJECT"))


def parse_registration_dates(log: DataFrame) -> DataFrame:
    """Each distinct ``data_cadastro`` string of the log's JSON objects and its strict date."""
    field = F.try_variant_get("v", "$.data_cadastro", "variant")
    raw = (
        _objects(log)
        .select(field.alias("f"))
        .where(json_type(F.col("f")) == "STRING")
        .select(F.try_variant_get("f", "$", "string").alias("raw"))
    )
    return raw.groupBy("raw").agg(F.count(F.lit(1)).alias("messages")).select(
        "raw", strict_date(F.col("raw")).alias("parsed"), "messages"
    )


def record_field_profile(log: DataFrame) -> DataFrame:
    """Per field name: objects holding it, JSON nulls, wrong types, absences.

    The five record fields are always listed.  Field names come from exploding
    each object's keys, so the work is one pass and one small aggregation.
    """
    objs = _objects(log)
    total = objs.agg(F.count(F.lit(1)))
    entries = objs.select(F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "fv"))
    known = F.col("field").isin(*RECORD_FIELDS)
    expected = F.create_map(*[x for k, t in FIELD_TYPES.items() for x in (F.lit(k), F.lit(t))])
    ftype = json_type(F.col("fv"))
    per_field = entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.when(ftype == "VOID", 1).otherwise(0)).alias("nulls"),
        F.sum(
            F.when(known & (ftype != "VOID") & (ftype != expected[F.col("field")]), 1).otherwise(0)
        ).alias("wrong_type"),
    )
    listed = log.sparkSession.createDataFrame([(f,) for f in RECORD_FIELDS], "field string")
    fields = per_field.join(listed, "field", "full")
    total = total.scalar()
    return fields.select(
        "field",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("wrong_type", F.lit(0)).cast("bigint").alias("wrong_type"),
        (total - F.coalesce("objects", F.lit(0))).cast("bigint").alias("absent"),
        F.col("field").isin(*RECORD_FIELDS).alias("known"),
    )
