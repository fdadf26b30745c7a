"""Reports over the change records carried by the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdflow.functions.dates import utc_date
from scdflow.functions.records import decode_utf8, json_type, parse_json_text
from scdflow.operators.dimension import number_top
from scdflow.operators.ordering import salted_count_distinct
from scdflow.sources.topic import messages


def latest_record_per_email(records: DataFrame) -> DataFrame:
    """Newest valid record per email (by registration date, then time and position) and the record count.

    A ``max`` over a struct reduces each key on the map side, so a hot key does
    not gather its records in one task.
    """
    best = records.groupBy("email").agg(
        F.max(
            F.struct("data_cadastro", "ts", "msg_offset", "partition", "topic", "nome", "sobrenome", "idade")
        ).alias("b"),
        F.count(F.lit(1)).alias("records"),
    )
    return best.select(
        "email",
        "b.nome",
        "b.sobrenome",
        "b.idade",
        "b.data_cadastro",
        "b.topic",
        "b.partition",
        "b.msg_offset",
        "records",
    )


def hot_email_report(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` emails with most records, their distinct names and share of all records."""
    counts = records.groupBy("email").agg(F.count(F.lit(1)).alias("records"))
    names = salted_count_distinct(
        records.select("email", F.struct("nome", "sobrenome").alias("_name")), ["email"], ["_name"], "distinct_names"
    )
    per_email = counts.join(names, "email")
    total = records.agg(F.count(F.lit(1)))
    top = per_email.orderBy(F.col("records").desc(), F.col("email").asc()).limit(k)
    return number_top(top, total, "records").select("rank", "email", "records", "distinct_names", "share")


def daily_registrations(records: DataFrame) -> DataFrame:
    """Per registration date: records, distinct emails, and records dated after their message day."""
    counts = records.groupBy(F.col("data_cadastro").alias("registered_on")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("data_cadastro") > utc_date("ts"), 1)).alias("later_than_message"),
    )
    emails = salted_count_distinct(
        records.select(F.col("data_cadastro").alias("registered_on"), "email"), ["registered_on"], ["email"], "emails"
    )
    return counts.join(emails, "registered_on").select("registered_on", "records", "emails", "later_than_message")


def approx_distinct_emails_daily(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct emails per message day (relative error ``rsd``)."""
    return records.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("approx_emails")
    )


# Characters stripped from both ends when folding an email: Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


#: Small letters that simple case folding maps to another small letter, and those letters.
FOLDED_FROM = "\u00b5\u017f\u0345\u03c2\u03d0\u03d1\u03d5\u03d6\u03f0\u03f1\u03f5\u1e9b\u1fbe"
FOLDED_TO = "\u03bc\u0073\u03b9\u03c3\u03b2\u03b8\u03c6\u03c0\u03ba\u03c1\u03b5\u1e61\u03b9"


def fold_email(email: Column | str = "email") -> Column:
    """Email with surrounding white space removed and letters case-folded, so that both small sigmas are one."""
    return F.translate(F.lower(F.regexp_replace(F.col(email) if isinstance(email, str) else email, _EDGE_SPACE, "")), FOLDED_FROM, FOLDED_TO)


def email_key_variants(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Exact emails that share their folded form with another exact email."""
    log_counts = records.groupBy("email").agg(F.count(F.lit(1)).alias("log_messages"))
    dim_counts = dim.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("dim_rows"))
    exact = log_counts.join(dim_counts, "email", "full").withColumn("folded", fold_email())
    shared = exact.groupBy("folded").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") > 1)
    zero = F.lit(0).cast("bigint")
    return exact.join(shared, "folded", "left_semi").select(
        "folded",
        "email",
        F.coalesce("log_messages", zero).alias("log_messages"),
        F.coalesce("dim_rows", zero).alias("dim_rows"),
    )


def key_payload_mismatch(log: DataFrame) -> DataFrame:
    """Keyed messages whose key bytes differ from the email inside the payload (or it has none)."""
    keyed = messages(log).where(F.col("key").isNotNull())
    v = parse_json_text(decode_utf8("value"))
    field = F.try_variant_get(v, "$.email", "variant")
    payload_email = F.when(
        json_type(v).startswith("OBJECT") & (json_type(field) == "STRING"), F.try_variant_get(field, "$", "string")
    )
    staged = keyed.withColumn("payload_email", payload_email)
    differs = F.col("payload_email").isNull() | (F.col("key") != F.encode(F.col("payload_email"), "UTF-8"))
    return staged.where(differs).select(
        "topic", "partition", "msg_offset", decode_utf8("key").alias("key_text"), "payload_email"
    )
