"""Jobs over the message log: scans, validation reports and log diagnostics.

Every job takes the session and the folder holding the warehouse tables and
returns a DataFrame; nothing is collected.  The log is scanned once per job,
with the validation expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.keys import message_key
from scdflow.operators import offsets, reports, validation
from scdflow.operators.scd2 import rank_versions, with_batch_day
from scdflow.sources import topic
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table
from scdflow.spec import DEFAULT_TOPIC

RESEND_TOPIC = "crm.clientes.reenvio"


def log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message log with a log source's columns."""
    return read_table(spark, tables_dir, "crm_topic")


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid change records of the log; invalid messages are skipped (reports only)."""
    return validation.valid_records(log_table(spark, tables_dir))


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message, offset renamed, key and payload decoded to text where valid UTF-8."""
    return topic.topic_scan(log_table(spark, tables_dir))


def topic_scan_from_offset(spark: SparkSession, tables_dir: str, topic_name: str = DEFAULT_TOPIC,
                           partition: int = 1, start: int | None = None) -> DataFrame:
    """One topic partition from ``start`` on (default: its first offset plus 1000), inclusive.

    Without an explicit start the bound is a scalar subquery, so the plan
    stays distributed and nothing is collected.
    """
    log = log_table(spark, tables_dir)
    if start is not None:
        return topic.scan_from_offset(log, topic_name, partition, start)
    start_at = topic.first_offset(log, topic_name, partition).select(F.col("first_offset") + 1000).scalar()
    part = log.where((F.col("topic") == topic_name) & (F.col("partition") == partition))
    return part.where(F.col("offset") >= start_at).select(
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("ts"), F.col("value").alias("payload")
    )


def parse_change_records(spark: SparkSession, tables_dir: str, mode: str = "set_aside",
                         quarantine_path: str | None = None) -> DataFrame:
    """Typed change records; invalid messages fail the run or go to a quarantine table."""
    if mode == "set_aside":
        quarantine_path = quarantine_path or fresh_location(spark, "quarantine")
    return validation.parse_change_records(log_table(spark, tables_dir), mode, quarantine_path)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every invalid message with the first reason it fails to a quarantine table, and return that table."""
    path = quarantine_path or fresh_location(spark, "quarantine")
    validation.quarantine_bad_messages(log_table(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payload_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, UTC day and outcome."""
    return validation.payload_quality_daily(log_table(spark, tables_dir))


def parse_registration_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct registration-date text and its strict date value."""
    return validation.parse_registration_dates(log_table(spark, tables_dir))


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, nulls and wrong types per field name of the log's JSON objects."""
    return validation.record_field_profile(log_table(spark, tables_dir))


def record_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deterministic UUID-shaped version key of every message."""
    log = log_table(spark, tables_dir)
    return log.select(
        "topic",
        "partition",
        F.col("offset").alias("msg_offset"),
        message_key("topic", "partition", "offset").alias("surrogate_key"),
    )


def rank_batch_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily batch's records numbered per email from 0, newest first."""
    ranked = rank_versions(with_batch_day(valid_records(spark, tables_dir)))
    return ranked.select(
        "topic", "partition", "msg_offset", "batch_day", "email", "data_cadastro", "version_rank", "is_latest"
    )


def batch_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, offset range and time range of each daily batch per topic partition."""
    return offsets.batch_offset_summary(log_table(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each topic partition's offset sequence."""
    return offsets.offset_gaps(log_table(spark, tables_dir))


def producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating the bytes of an earlier message of their topic partition."""
    return offsets.producer_retries(log_table(spark, tables_dir))


def late_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than a message before them in their partition."""
    return offsets.late_timestamps(log_table(spark, tables_dir))


def topic_compaction(spark: SparkSession, tables_dir: str, topic_name: str = RESEND_TOPIC) -> DataFrame:
    """The keyed resend topic compacted to the last message per key."""
    return offsets.topic_compaction(log_table(spark, tables_dir), topic_name)


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages whose key differs from the email inside their payload."""
    return reports.key_payload_mismatch(log_table(spark, tables_dir))


def latest_record_per_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid record per email across the whole log."""
    return reports.latest_record_per_email(valid_records(spark, tables_dir))


def hot_email_report(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` emails carrying the most valid records."""
    return reports.hot_email_report(valid_records(spark, tables_dir), k)


def daily_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records and distinct customers per registration date."""
    return reports.daily_registrations(valid_records(spark, tables_dir))


def approx_distinct_emails_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per message day."""
    return reports.approx_distinct_emails_daily(valid_records(spark, tables_dir))


def email_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys differing only in case or surrounding white space."""
    dim = read_table(spark, tables_dir, "client_dim")
    return reports.email_key_variants(valid_records(spark, tables_dir), dim)


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: the ledger's high-water offset and the next offset to read."""
    log = log_table(spark, tables_dir)
    return offsets.resume_positions(log, read_table(spark, tables_dir, "offset_ledger"))


def resume_positions_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-02-20 00:00:00") -> DataFrame:
    """Positions as of an earlier moment and how many messages a restart from there reads."""
    log = log_table(spark, tables_dir)
    return offsets.resume_replay(log, read_table(spark, tables_dir, "offset_ledger"), as_of)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each topic partition runs beyond its ledger position."""
    log = log_table(spark, tables_dir)
    return offsets.consumer_lag(log, read_table(spark, tables_dir, "offset_ledger"))


def ledger_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows without a partition, rewinding, repeating or pointing beyond the log."""
    log = log_table(spark, tables_dir)
    return offsets.ledger_anomalies(read_table(spark, tables_dir, "offset_ledger"), log)


def ledger_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of messages that the ledger passed but bronze never received."""
    ledger, landings = (read_table(spark, tables_dir, name) for name in ("offset_ledger", "bronze_landings"))
    return offsets.ledger_gaps(log_table(spark, tables_dir), ledger, landings)


# What the log jobs return, stated in SQL over the stored tables (DuckDB
# dialect), used by the tests as an independent statement of each result.
# CLASSIFIED_MESSAGES_SQL is the validation rule for change records: it gives
# every message its typed fields and the first reason it is invalid.
def classification_sql(source: str, keep: str) -> str:
    """Classify ``source`` rows carrying ``value`` (bytes) and ``txt`` (decoded text, null if not UTF-8).

    ``keep`` lists the source columns passed through.
    """
    return f"""
WITH parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM ({source})
),
typed AS (
    SELECT *,
           json_type(js) AS t_all,
           json_type(js, '$.nome') AS t_nome,
           json_type(js, '$.sobrenome') AS t_sobrenome,
           json_type(js, '$.idade') AS t_idade,
           json_type(js, '$.email') AS t_email,
           json_type(js, '$.data_cadastro') AS t_date,
           json_extract_string(js, '$.data_cadastro') AS date_text
    FROM parsed
),
checked AS (
    SELECT *,
           CASE WHEN t_date = 'VARCHAR' AND regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS parsed_date,
           (t_idade IS NULL OR t_idade = 'NULL'
            OR (t_idade IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(js, '$.idade') AS HUGEINT)
                                       BETWEEN -2147483648 AND 2147483647)) AS idade_ok
    FROM typed
)
SELECT {keep},
       json_extract_string(js, '$.nome') AS nome,
       json_extract_string(js, '$.sobrenome') AS sobrenome,
       CASE WHEN idade_ok THEN TRY_CAST(json_extract(js, '$.idade') AS INTEGER) END AS idade,
       json_extract_string(js, '$.email') AS email,
       parsed_date AS data_cadastro,
       CASE WHEN value IS NULL THEN 'null_payload'
            WHEN txt IS NULL THEN 'not_utf8'
            WHEN js IS NULL THEN 'not_json'
            WHEN t_all <> 'OBJECT' THEN 'not_object'
            WHEN t_email IS DISTINCT FROM 'VARCHAR' THEN 'bad_email'
            WHEN parsed_date IS NULL THEN 'bad_date'
            WHEN NOT (coalesce(t_nome, 'NULL') IN ('NULL', 'VARCHAR')
                      AND coalesce(t_sobrenome, 'NULL') IN ('NULL', 'VARCHAR') AND idade_ok) THEN 'bad_type'
       END AS reason
FROM checked
"""


# Every log message with its typed fields and the first reason it is invalid.
CLASSIFIED_MESSAGES_SQL = classification_sql(
    """SELECT topic, partition, "offset" AS msg_offset, "timestamp" AS ts, value, try(decode(value)) AS txt
       FROM crm_topic""",
    "topic, partition, msg_offset, ts, value",
)

VALID_RECORDS_SQL = f"""
SELECT topic, partition, msg_offset, ts, nome, sobrenome, idade, email, data_cadastro
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL
"""

PARSE_CHANGE_RECORDS_SQL = VALID_RECORDS_SQL

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, partition, msg_offset, value AS payload, reason
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

PAYLOAD_QUALITY_DAILY_SQL = f"""
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(reason, 'valid') AS reason,
       count(*) AS messages
FROM ({CLASSIFIED_MESSAGES_SQL})
GROUP BY ALL
"""

LATEST_RECORD_PER_EMAIL_SQL = f"""
SELECT email, nome, sobrenome, idade, data_cadastro, topic, partition, msg_offset, records FROM (
    SELECT *, count(*) OVER (PARTITION BY email) AS records,
           row_number() OVER (PARTITION BY email ORDER BY data_cadastro DESC, ts DESC, msg_offset DESC,
                                                   partition DESC, topic DESC) AS r
    FROM ({VALID_RECORDS_SQL})
) WHERE r = 1
"""

HOT_EMAIL_REPORT_SQL = f"""
WITH v AS ({VALID_RECORDS_SQL})
SELECT CAST(row_number() OVER (ORDER BY records DESC, email) AS INTEGER) AS rank,
       email, records, distinct_names, CAST(records AS DOUBLE) / (SELECT count(*) FROM v) AS share
FROM (
    SELECT email, count(*) AS records,
           count(DISTINCT struct_pack(n := nome, s := sobrenome)) AS distinct_names
    FROM v GROUP BY email
)
ORDER BY records DESC, email
LIMIT 20
"""

DAILY_REGISTRATIONS_SQL = f"""
SELECT data_cadastro AS registered_on, count(*) AS records, count(DISTINCT email) AS emails,
       count(*) FILTER (WHERE data_cadastro > CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS later_than_message
FROM ({VALID_RECORDS_SQL})
GROUP BY data_cadastro
"""

RANK_VERSIONS_SQL = f"""
SELECT topic, partition, msg_offset, batch_day, email, data_cadastro,
       CAST(r - 1 AS INTEGER) AS version_rank, r = 1 AS is_latest
FROM (
    SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS batch_day,
           row_number() OVER (PARTITION BY CAST(ts AT TIME ZONE 'UTC' AS DATE), email
                              ORDER BY data_cadastro DESC, msg_offset DESC, partition DESC, topic DESC) AS r
    FROM ({VALID_RECORDS_SQL})
)
"""

TOPIC_SCAN_FROM_OFFSET_SQL = """
SELECT "offset" AS msg_offset, "timestamp" AS ts, value AS payload
FROM crm_topic
WHERE topic = 'crm.clientes.cadastro' AND partition = 1
  AND "offset" >= (SELECT min("offset") + 1000 FROM crm_topic
                   WHERE topic = 'crm.clientes.cadastro' AND partition = 1)
"""

RECORD_SURROGATE_KEYS_SQL = """
SELECT topic, partition, msg_offset,
       concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]) AS surrogate_key
FROM (SELECT topic, partition, "offset" AS msg_offset,
             md5(topic || ':' || CAST(partition AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) AS h
      FROM crm_topic)
"""

BATCH_OFFSET_SUMMARY_SQL = """
SELECT topic, partition, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM crm_topic GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, partition, "offset",
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, partition, "offset" FROM crm_topic))
WHERE nxt > "offset" + 1
"""

PRODUCER_RETRIES_SQL = """
SELECT topic, partition, msg_offset, first_offset, CAST(copy_no AS INTEGER) AS copy_no FROM (
    SELECT topic, partition, "offset" AS msg_offset,
           min("offset") OVER (PARTITION BY topic, partition, key, value) AS first_offset,
           row_number() OVER (PARTITION BY topic, partition, key, value ORDER BY "offset") - 1 AS copy_no
    FROM crm_topic
) WHERE copy_no > 0
"""

LATE_TIMESTAMPS_SQL = """
SELECT topic, partition, msg_offset, ts, max_prior_ts,
       CAST(epoch_us(max_prior_ts) - epoch_us(ts) AS DOUBLE) / 1000000 AS delay_seconds
FROM (SELECT topic, partition, "offset" AS msg_offset, "timestamp" AS ts,
             max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
      FROM crm_topic)
WHERE ts < max_prior_ts
"""

TOPIC_COMPACTION_SQL = """
SELECT partition, msg_offset, key, value, ts FROM (
    SELECT partition, "offset" AS msg_offset, key, value, "timestamp" AS ts,
           row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS r
    FROM crm_topic WHERE topic = 'crm.clientes.reenvio' AND key IS NOT NULL
) WHERE r = 1 AND value IS NOT NULL
"""

# Ledger rows with their pair resolved: rows without a partition mean
# partition 0 of the registration topic.
LEDGER_PAIRS_SQL = """
SELECT CASE WHEN partition IS NULL THEN 'crm.clientes.cadastro' ELSE kafka_topic END AS topic,
       coalesce(partition, 0) AS part, kafka_topic, partition, last_offset, exec_date
FROM offset_ledger
"""

RESUME_POSITIONS_SQL = f"""
WITH l AS ({LEDGER_PAIRS_SQL}),
hw AS (SELECT topic, part, max(last_offset) AS last_offset, count(*) AS n FROM l GROUP BY topic, part)
SELECT p.topic, p.partition, hw.last_offset, coalesce(hw.last_offset + 1, 0) AS next_offset,
       coalesce(hw.n, 0) AS ledger_rows
FROM (SELECT DISTINCT topic, partition FROM crm_topic) p
LEFT JOIN hw ON hw.topic = p.topic AND hw.part = p.partition
"""

RESUME_POSITIONS_AS_OF_SQL = f"""
WITH l AS ({LEDGER_PAIRS_SQL}),
hw AS (SELECT topic, part, max(last_offset) AS last_offset FROM l
       WHERE exec_date <= TIMESTAMPTZ '2026-02-20 00:00:00+00' GROUP BY topic, part),
pos AS (
    SELECT p.topic, p.partition, hw.last_offset, coalesce(hw.last_offset + 1, 0) AS next_offset
    FROM (SELECT DISTINCT topic, partition FROM crm_topic) p
    LEFT JOIN hw ON hw.topic = p.topic AND hw.part = p.partition
)
SELECT pos.*, (SELECT count(*) FROM crm_topic c
               WHERE c.topic = pos.topic AND c.partition = pos.partition AND c."offset" >= pos.next_offset)
           AS replay
FROM pos
"""

CONSUMER_LAG_SQL = f"""
WITH l AS ({LEDGER_PAIRS_SQL}),
hw AS (SELECT topic, part, max(last_offset) AS position FROM l GROUP BY topic, part)
SELECT c.topic, c.partition, any_value(hw.position) AS position, max(c."offset") AS log_end,
       count(*) FILTER (WHERE hw.position IS NULL OR c."offset" > hw.position) AS unread,
       max(c."offset") - any_value(hw.position) AS lag_offsets,
       min(c."timestamp") FILTER (WHERE hw.position IS NULL OR c."offset" > hw.position) AS oldest_unread_ts
FROM crm_topic c LEFT JOIN hw ON hw.topic = c.topic AND hw.part = c.partition
GROUP BY c.topic, c.partition
"""

LEDGER_ANOMALIES_SQL = f"""
WITH l AS (
    SELECT *, max(last_offset) OVER (PARTITION BY topic, part ORDER BY exec_date, last_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM ({LEDGER_PAIRS_SQL})
),
ends AS (SELECT topic, partition, max("offset") AS log_end FROM crm_topic GROUP BY topic, partition)
SELECT kafka_topic, l.partition, last_offset, exec_date,
       CASE WHEN l.partition IS NULL THEN 'legacy_partition'
            WHEN last_offset < prior THEN 'rewind'
            WHEN last_offset = prior THEN 'repeat'
            WHEN last_offset > coalesce(log_end, -1) THEN 'beyond_log' END AS kind
FROM l LEFT JOIN ends ON ends.topic = l.topic AND ends.partition = l.part
WHERE kind IS NOT NULL
"""

TOPIC_SCAN_SQL = """
SELECT topic, partition, "offset" AS msg_offset, "timestamp" AS ts,
       try(decode(key)) AS key_text, try(decode(value)) AS payload_text
FROM crm_topic
"""

KEY_PAYLOAD_MISMATCH_SQL = """
SELECT topic, partition, msg_offset, try(decode(key)) AS key_text, payload_email FROM (
    SELECT topic, partition, "offset" AS msg_offset, key,
           CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.email') = 'VARCHAR'
                THEN json_extract_string(js, '$.email') END AS payload_email
    FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM crm_topic)
    WHERE key IS NOT NULL
) WHERE payload_email IS NULL OR key <> encode(payload_email)
"""

PARSE_REGISTRATION_DATES_SQL = """
SELECT raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(raw, '%Y-%m-%d') AS DATE) END AS parsed,
       count(*) AS messages
FROM (
    SELECT json_extract_string(js, '$.data_cadastro') AS raw
    FROM (SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM crm_topic)
    WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.data_cadastro') = 'VARCHAR'
)
GROUP BY raw
"""

EMAIL_KEY_VARIANTS_SQL = f"""
WITH log_counts AS (SELECT email, count(*) AS log_messages FROM ({VALID_RECORDS_SQL}) GROUP BY email),
dim_counts AS (SELECT email, count(*) AS dim_rows FROM client_dim WHERE email IS NOT NULL GROUP BY email),
exact AS (
    SELECT coalesce(l.email, d.email) AS email, coalesce(log_messages, 0) AS log_messages,
           coalesce(dim_rows, 0) AS dim_rows
    FROM log_counts l FULL JOIN dim_counts d ON l.email = d.email
),
folded AS (SELECT translate(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')),
                           '{reports.FOLDED_FROM}', '{reports.FOLDED_TO}') AS folded, * FROM exact)
SELECT folded, email, log_messages, dim_rows FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) > 1)
"""

VALIDATE_STREAM_SQL = f"""
SELECT topic, partition, msg_offset, reason IS NULL AS valid, reason FROM ({CLASSIFIED_MESSAGES_SQL})
"""

# Messages beyond their pair's ledger position, as one consumer run reads them.
UNREAD_MESSAGES_SQL = f"""
WITH hw AS (SELECT topic, part, max(last_offset) AS position FROM ({LEDGER_PAIRS_SQL}) GROUP BY topic, part)
SELECT c.* FROM crm_topic c LEFT JOIN hw ON hw.topic = c.topic AND hw.part = c.partition
WHERE hw.position IS NULL OR c."offset" > hw.position
"""

INGEST_TOPIC_TO_BRONZE_SQL = f"""
SELECT topic, partition, "offset" AS msg_offset, value AS payload,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at, 2026 AS year, 4 AS month, 1 AS day
FROM ({UNREAD_MESSAGES_SQL})
"""

INGEST_TOPIC_STREAM_SQL = f"""
SELECT topic, partition, "offset" AS msg_offset, value AS payload FROM ({UNREAD_MESSAGES_SQL})
"""

OFFSET_LEDGER_APPEND_SQL = f"""
SELECT topic AS kafka_topic, partition, max("offset") AS last_offset, count(*) AS messages,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS exec_date
FROM ({UNREAD_MESSAGES_SQL}) GROUP BY topic, partition
"""

LEDGER_COMPACT_SQL = f"""
WITH l AS ({LEDGER_PAIRS_SQL}),
best AS (SELECT topic, part, max(last_offset) AS last_offset, count(*) AS runs FROM l GROUP BY topic, part)
SELECT b.topic AS kafka_topic, b.part AS partition, b.last_offset,
       (SELECT min(exec_date) FROM l WHERE l.topic = b.topic AND l.part = b.part AND l.last_offset = b.last_offset)
           AS exec_date,
       b.runs
FROM best b
"""

BRONZE_WRITE_PARTITIONED_SQL = """
SELECT topic, partition, "offset" AS msg_offset, try(decode(value)) AS payload, value AS payload_bytes,
       year(d) AS year, month(d) AS month, day(d) AS day
FROM (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS d FROM crm_topic)
"""

BRONZE_READ_BATCH_SQL = """
SELECT topic, partition, "offset" AS msg_offset, value AS payload_bytes
FROM crm_topic WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-02'
"""

NEW_PROSPECTS_SQL = f"""
SELECT prospect_id, nome, sobrenome, idade, email, captured_at FROM prospects
WHERE email NOT IN (SELECT email FROM client_dim WHERE email IS NOT NULL
                    UNION SELECT email FROM ({VALID_RECORDS_SQL}) WHERE email IS NOT NULL)
"""

RECORD_FIELD_PROFILE_SQL = """
WITH objs AS (
    SELECT js FROM (SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM crm_topic)
    WHERE json_type(js) = 'OBJECT'
),
entries AS (SELECT e.key AS field, e.type AS t FROM objs, json_each(objs.js) e),
per_field AS (
    SELECT field, count(*) AS objects, count(*) FILTER (WHERE t = 'NULL') AS nulls,
           count(*) FILTER (WHERE t <> 'NULL' AND (
               (field IN ('nome', 'sobrenome', 'email', 'data_cadastro') AND t <> 'VARCHAR')
               OR (field = 'idade' AND t NOT IN ('BIGINT', 'UBIGINT')))) AS wrong_type
    FROM entries GROUP BY field
),
listed AS (SELECT unnest(['nome', 'sobrenome', 'idade', 'email', 'data_cadastro']) AS field)
SELECT coalesce(p.field, l.field) AS field, coalesce(objects, 0) AS objects, coalesce(nulls, 0) AS nulls,
       coalesce(wrong_type, 0) AS wrong_type, (SELECT count(*) FROM objs) - coalesce(objects, 0) AS absent,
       coalesce(p.field, l.field) IN ('nome', 'sobrenome', 'idade', 'email', 'data_cadastro') AS known
FROM per_field p FULL JOIN listed l ON p.field = l.field
"""

LEDGER_GAP_REPORT_SQL = f"""
WITH l AS ({LEDGER_PAIRS_SQL}),
hw AS (SELECT topic, part, max(last_offset) AS position FROM l GROUP BY topic, part),
passed AS (
    SELECT c.topic, c.partition, c."offset" AS o,
           NOT EXISTS (SELECT 1 FROM bronze_landings b
                       WHERE b.topic = c.topic AND b.partition = c.partition AND b.msg_offset = c."offset") AS skipped
    FROM crm_topic c JOIN hw ON hw.topic = c.topic AND hw.part = c.partition AND c."offset" <= hw.position
),
runs AS (SELECT *, count(*) FILTER (NOT skipped) OVER (PARTITION BY topic, partition ORDER BY o) AS run FROM passed),
holes AS (
    SELECT topic, partition, min(o) AS first_offset, max(o) AS last_offset, count(*) AS messages
    FROM runs WHERE skipped GROUP BY topic, partition, run
)
SELECT h.*, (SELECT min(exec_date) FROM l WHERE l.topic = h.topic AND l.part = h.partition
             AND l.last_offset >= h.last_offset) AS passed_at
FROM holes h
"""
