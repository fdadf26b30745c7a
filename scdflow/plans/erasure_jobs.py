"""Erasing customers and handing over what is stored about them, as data-protection requests demand.

A customer is known by email, however it is written: emails match when they are
equal without surrounding white space and letter case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.dates import SECONDS_PER_DAY
from scdflow.functions.records import _evaluate_once, decode_utf8, json_type, parse_json_text
from scdflow.operators.reports import fold_email
from scdflow.sources import bronze
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table, spread

DEFAULT_EMAILS = ("sem.email@lojas-parceiras.example",)


def is_listed(email: Column, emails: tuple[str, ...]) -> Column:
    """Whether an email is one of ``emails`` in some way of writing it; false for null."""
    folded = fold_email(email)
    return F.coalesce(F.exists(F.array(*[fold_email(F.lit(e)) for e in emails]), lambda e: e == folded), F.lit(False))


def erase_from_archive(objects: DataFrame, emails: tuple[str, ...]) -> DataFrame:
    """Each archived object without the array elements that carry a listed email.

    Columns: ``path``, ``readable``, ``content`` (the remaining array as JSON
    text), ``erased`` and ``kept`` (elements).  The last three are null for an
    object that isn't a readable array.  Other elements keep order and values,
    whether they are valid change records or not.
    """
    def remaining(element: Column, position: Column) -> Column:
        is_object = json_type(element).startswith("OBJECT")
        email = F.when(is_object, F.try_variant_get(element, "$.email", "variant"))
        listed = is_listed(F.when(json_type(email) == "STRING", F.try_variant_get(email, "$", "string")), emails)
        as_written = F.when(is_object | json_type(element).startswith("ARRAY"), F.get("texts", position)).otherwise(F.to_json(element))
        return F.when(~listed, as_written)

    arrays = bronze.archive_arrays(objects.select("path", "content"))
    left = arrays.select("path", F.size("elements").alias("_n"), F.col("elements").isNotNull().alias("readable"),
                         F.filter(F.transform("elements", remaining), lambda text: text.isNotNull()).alias("_left"))
    return left.select(
        "path",
        "readable",
        F.when(F.col("readable"), F.concat(F.lit("["), F.array_join("_left", ","), F.lit("]"))).alias("content"),
        F.when(F.col("readable"), F.col("_n") - F.size("_left")).alias("erased"),
        F.when(F.col("readable"), F.size("_left")).alias("kept"),
    )


def erase_customers(spark: SparkSession, tables_dir: str, emails: tuple[str, ...] = DEFAULT_EMAILS,
                    workspace: str | None = None) -> DataFrame:
    """Write archive and dimension anew without the listed customers; returns the new archive.

    Objects that can't be searched are copied to ``unreadable`` for review.
    """
    workspace = workspace or fresh_location(spark, "erasure")
    objects = read_table(spark, tables_dir, "bronze_objects")
    erase_from_archive(objects, emails).write.mode("overwrite").parquet(f"{workspace}/archive")
    archive = spark.read.parquet(f"{workspace}/archive")
    objects.join(archive.where("not readable").select("path"), "path", "left_semi").write.mode("overwrite").parquet(f"{workspace}/unreadable")
    dim = read_table(spark, tables_dir, "client_dim")
    dim.where(~is_listed(F.col("email"), emails)).write.mode("overwrite").parquet(f"{workspace}/dimension")
    return archive


def email_of(record: Column) -> Column:
    """The email of a JSON object (a variant) where it is a string, else null."""
    email = F.when(json_type(record).startswith("OBJECT"), F.try_variant_get(record, "$.email", "variant"))
    return F.when(json_type(email) == "STRING", F.try_variant_get(email, "$", "string"))


def stored_records(log: DataFrame, objects: DataFrame, dim: DataFrame, prospects: DataFrame) -> DataFrame:
    """Every record that is kept about someone: ``source``, ``place``, ``email``, ``stored_at`` and ``record`` as JSON text."""
    def rows(df: DataFrame, source: str, place: Column, email: Column, stored_at: Column, record: Column) -> DataFrame:
        return df.select(F.lit(source).alias("source"), place.alias("place"), email.alias("email"), stored_at.alias("stored_at"), record.alias("record"))

    def fields(*names: str) -> Column:
        return F.to_json(F.struct(*names), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})

    log = spread(log.select("topic", "partition", "offset", "timestamp", decode_utf8("value").alias("text")))
    log = _evaluate_once(log.withColumn("json", parse_json_text("text")))  # a filter on the email would parse every text again
    elements = bronze.archive_elements(objects).join(objects.select("path", "modificationTime"), "path")
    # An instant of its own for midnight UTC, whatever the session's time zone.
    midnight = F.timestamp_seconds(F.unix_date("effective_date") * F.lit(SECONDS_PER_DAY).cast("long"))
    parts = [
        rows(log, "log", F.concat_ws("/", "topic", "partition", "offset"), email_of(F.col("json")), F.col("timestamp"), F.col("text")),
        rows(elements, "archive", F.concat_ws("#", "path", "position"), email_of(F.col("element")), F.col("modificationTime"), F.col("element_text")),
        rows(dim, "dimension", F.col("surrogate_key"), F.col("email"), midnight, fields("nome", "sobrenome", "idade", "email", "data_cadastro", "end_date")),
        rows(prospects, "prospects", F.col("prospect_id").cast("string"), F.col("email"), F.col("captured_at"), fields("nome", "sobrenome", "idade", "email")),
    ]
    return reduce(DataFrame.unionByName, parts)


def customer_data_export(spark: SparkSession, tables_dir: str, emails: tuple[str, ...] | None = None, workspace: str | None = None) -> DataFrame:
    """All records of the customers who ask for their data; by default of the placeholder address and the first prospect.

    Payloads and archived objects that can't be searched are listed in ``unsearchable`` for review.
    """
    workspace = workspace or fresh_location(spark, "data_export")
    log, objects, dim, prospects = (read_table(spark, tables_dir, name) for name in ("crm_topic", "bronze_objects", "client_dim", "prospects"))
    if emails is None:
        first = prospects.agg(F.min_by("email", "prospect_id")).first()[0]
        emails = (*DEFAULT_EMAILS, *([first] if first else []))
    broken = log.where(F.col("value").isNotNull() & parse_json_text(decode_utf8("value")).isNull())
    unreadable = bronze.archive_arrays(objects.select("path", "content")).where("elements is null")
    broken = broken.select(F.concat_ws("/", "topic", "partition", "offset").alias("place"), F.col("value").alias("content"))
    broken.unionByName(unreadable.select(F.col("path").alias("place"), "content")).write.mode("overwrite").parquet(f"{workspace}/unsearchable")
    stored_records(log, objects, dim, prospects).where(is_listed(F.col("email"), emails)).write.mode("overwrite").parquet(f"{workspace}/export")
    return spark.read.parquet(f"{workspace}/export")


# The exported records, stated in SQL over the stored tables (DuckDB dialect).
CUSTOMER_DATA_EXPORT_SQL = f"""
WITH asked AS (SELECT unnest(['{DEFAULT_EMAILS[0]}', (SELECT min_by(email, prospect_id) FROM prospects)]) AS email),
arrays AS (
    SELECT path, "modificationTime" AS written_at, try(decode(content)) AS js FROM bronze_objects
    WHERE json_valid(try(decode(content))) AND json_type(try(decode(content))) = 'ARRAY'
),
elements AS (SELECT path, written_at, unnest(generate_series(0, json_array_length(js)::BIGINT - 1)) AS i, js FROM arrays),
records AS (
    SELECT 'log' AS source, concat_ws('/', topic, partition, "offset") AS place, "timestamp" AS stored_at, try(decode(value)) AS record FROM crm_topic
    WHERE json_valid(try(decode(value)))
    UNION ALL SELECT 'archive', path || '#' || i, written_at, CAST(json_extract(js, '$[' || i || ']') AS VARCHAR) FROM elements
    UNION ALL SELECT 'dimension', surrogate_key, CAST(effective_date AS TIMESTAMPTZ), CAST(json_object(
        'nome', nome, 'sobrenome', sobrenome, 'idade', idade, 'email', email, 'data_cadastro', CAST(data_cadastro AS VARCHAR),
        'end_date', CAST(end_date AS VARCHAR)) AS VARCHAR) FROM client_dim
    UNION ALL SELECT 'prospects', CAST(prospect_id AS VARCHAR), captured_at, CAST(json_object(
        'nome', nome, 'sobrenome', sobrenome, 'idade', idade, 'email', email) AS VARCHAR) FROM prospects
),
named AS (SELECT *, CASE WHEN json_type(record) = 'OBJECT' AND json_type(record, '$.email') = 'VARCHAR' THEN json_extract_string(record, '$.email') END AS email FROM records)
SELECT source, place, email, stored_at, record FROM named
WHERE lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) IN (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM asked)
"""
