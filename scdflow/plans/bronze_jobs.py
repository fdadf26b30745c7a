"""Jobs that land the log in bronze, read bronze back, and convert the legacy archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions.dates import as_date, date_parts, utc_date
from scdflow.functions.records import classify_values, json_type
from scdflow.plans.log_jobs import classification_sql
from scdflow.sources import bronze
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table, spread
from scdflow.sources.topic import messages

BACKFILL_BATCH = "backfill"
ARCHIVE_BATCH = "archive"

ELEMENT_COLUMNS = ["path", "position", "nome", "sobrenome", "idade", "email", "data_cadastro"]


def backfill_log(log: DataFrame, root: str, batch_id: str = BACKFILL_BATCH) -> list[str]:
    """Land every message of ``log`` in bronze, each on the UTC date of its own timestamp."""
    rows = bronze.landing_rows(messages(spread(log)), F.col("ts"), batch_id)
    return bronze.land(rows, root)


def bronze_write_partitioned(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfill the whole log into bronze and return what reads back."""
    root = root or fresh_location(spark, "bronze")
    backfill_log(read_table(spark, tables_dir, "crm_topic"), root)
    landed = bronze.read_bronze(spark, root)
    return landed.select("topic", "partition", "msg_offset", "payload", "payload_bytes", "year", "month", "day")


def bronze_read_batch(spark: SparkSession, tables_dir: str, day: str = "2026-03-02",
                      root: str | None = None) -> DataFrame:
    """The messages landed for one ingestion day, reading only that day's folders."""
    root = root or fresh_location(spark, "bronze")
    backfill_log(read_table(spark, tables_dir, "crm_topic"), root)
    d = as_date(day)
    landed = bronze.read_bronze(spark, root, d.year, d.month, d.day)
    return landed.select("topic", "partition", "msg_offset", "payload_bytes")


# ---- the legacy archive -------------------------------------------------------


def classified_elements(objects: DataFrame) -> DataFrame:
    """Every element of every readable archived array, checked like a log payload."""
    elements = bronze.archive_elements(spread(objects))
    return classify_values(elements.select("path", "position", F.col("element").alias("_json")), F.lit(None).cast("string")).drop("_json")


def bronze_read_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid change records of the archive's arrays with their object and position."""
    objects = read_table(spark, tables_dir, "bronze_objects")
    return classified_elements(objects).where(F.col("reason").isNull()).select(*ELEMENT_COLUMNS)


def bronze_object_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived object: readable, element count, valid and invalid elements, length check.

    Each object is read once, and only its elements travel on, not its bytes.
    """
    arrays = bronze.archive_arrays(read_table(spark, tables_dir, "bronze_objects").select("path", "length", "content"))
    per_object = ["path", F.col("elements").isNotNull().alias("readable"),
                  (F.col("length") == F.octet_length("content")).alias("length_matches")]
    elements = arrays.select(*per_object, F.posexplode_outer("elements").alias("position", "_json"))
    checked = classify_values(elements, F.lit(None).cast("string"))
    counts = checked.groupBy("path", "readable", "length_matches").agg(
        F.count("position").cast("int").alias("_n"),
        F.count(F.when(F.col("reason").isNull(), F.col("position"))).cast("int").alias("_valid"),
    )
    return counts.select(
        "path",
        "readable",
        F.when(F.col("readable"), F.col("_n")).alias("elements"),
        F.when(F.col("readable"), F.col("_valid")).alias("valid"),
        F.when(F.col("readable"), F.col("_n") - F.col("_valid")).alias("invalid"),
        "length_matches",
    )


def bronze_object_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic, folder date and landing time of each archived object, and whether they agree."""
    return bronze.archive_paths(read_table(spark, tables_dir, "bronze_objects"))


def archive_landing_rows(objects: DataFrame) -> DataFrame:
    """One line-per-record bronze row per array element, valid or not."""
    landed = bronze.archive_paths(objects).select("path", "topic", "landed_at")
    elements = bronze.archive_elements(objects).join(landed, "path")
    day = utc_date("landed_at")
    return elements.select(
        F.col("path").alias("source_path"),
        "position",
        F.col("element_text").alias("payload"),
        F.col("landed_at").alias("ingested_at"),
        "topic",
        *[c.alias(n) for n, c in date_parts(day).items()],
        F.lit(ARCHIVE_BATCH).alias("batch_id"),
    )


def skipped_objects(objects: DataFrame) -> DataFrame:
    """Archived objects that are not a readable JSON array, with their size."""
    arrays = bronze.archive_arrays(objects.select("path", "content", "length"))
    return arrays.where(F.col("elements").isNull()).select("path", "length")


def bronze_backfill_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Convert the legacy archive to line-per-record bronze; skipped objects are listed beside it.

    Folders are overwritten per partition, so converting twice leaves one copy.
    """
    root = root or fresh_location(spark, "bronze_archive")
    objects = read_table(spark, tables_dir, "bronze_objects")
    rows = archive_landing_rows(objects)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*bronze.PARTITIONS)
        .json(f"{root}/records")
    )
    skipped_objects(objects).write.mode("overwrite").parquet(f"{root}/skipped_objects")
    schema = "source_path STRING, position INT, payload STRING, ingested_at TIMESTAMP"
    back = spark.read.schema(schema).json(f"{root}/records")
    day = utc_date("ingested_at")
    return back.select("source_path", "position", "payload", "ingested_at", *[c.alias(n) for n, c in date_parts(day).items()])


def archive_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema the archived records imply: per field, its merged JSON type and how often it occurs.

    Types are merged across all elements with ``schema_of_variant_agg``, a
    partial aggregation, so the inference reads every record instead of a
    sample and never gathers records in one place.  A field seen with
    conflicting types infers as ``VARIANT``.
    """
    objects = read_table(spark, tables_dir, "bronze_objects")
    elements = bronze.archive_elements(objects)
    objs = elements.where(json_type(F.col("element")).startswith("OBJECT"))
    total = objs.agg(F.count(F.lit(1))).scalar()
    fields = objs.select(F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "v"))
    per_field = fields.groupBy("field").agg(
        F.schema_of_variant_agg(F.when(json_type(F.col("v")) != "VOID", F.col("v"))).alias("inferred_type"),
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(json_type(F.col("v")) == "VOID", 1)).alias("nulls"),
    )
    return per_field.select(
        "field",
        "inferred_type",
        "present",
        "nulls",
        (total - F.col("present")).alias("absent"),
        (F.col("present") < total).alias("nullable_by_absence"),
    )


def archive_records(objects: DataFrame) -> DataFrame:
    """Valid archived records shaped for the merge: one batch per object, in landing order.

    The object's path stands in for the topic and the array position for the
    offset, so ties within a batch go to the later position and every version
    gets a distinct deterministic key.
    """
    landed = bronze.archive_paths(objects).select("path", "landed_at")
    valid = classified_elements(objects).where(F.col("reason").isNull()).join(landed, "path")
    return valid.select(
        F.col("path").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("position").cast("bigint").alias("msg_offset"),
        F.col("landed_at").alias("ts"),
        "nome",
        "sobrenome",
        "idade",
        "email",
        "data_cadastro",
        utc_date("landed_at").alias("batch_day"),
        F.struct("landed_at", "path").alias("batch_order"),
    )


# What the archive jobs return, stated in SQL over the stored tables (DuckDB
# dialect), used by the tests as an independent statement of each result.
ARCHIVE_ELEMENTS_SQL = """
WITH objs AS (SELECT path, try(decode(content)) AS txt FROM bronze_objects),
arrays AS (SELECT path, txt FROM objs WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'ARRAY'),
numbered AS (SELECT path, txt, unnest(range(CAST(json_array_length(txt) AS BIGINT))) AS position FROM arrays)
SELECT path, CAST(position AS INTEGER) AS position,
       CAST(json_extract(txt, '$[' || position || ']') AS VARCHAR) AS element
FROM numbered
"""

CLASSIFIED_ELEMENTS_SQL = classification_sql(
    f"SELECT path, position, encode(element) AS value, element AS txt FROM ({ARCHIVE_ELEMENTS_SQL})",
    "path, position",
)

BRONZE_READ_JSON_SQL = f"""
SELECT path, position, nome, sobrenome, idade, email, data_cadastro
FROM ({CLASSIFIED_ELEMENTS_SQL}) WHERE reason IS NULL
"""

BRONZE_OBJECT_HEALTH_SQL = f"""
WITH objs AS (SELECT path, length, content, try(decode(content)) AS txt FROM bronze_objects),
judged AS (
    SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'ARRAY', false) AS readable
    FROM objs
),
valid AS (SELECT path, count(*) FILTER (WHERE reason IS NULL) AS n FROM ({CLASSIFIED_ELEMENTS_SQL}) GROUP BY path)
SELECT j.path, j.readable,
       CASE WHEN j.readable THEN CAST(json_array_length(j.txt) AS INTEGER) END AS elements,
       CASE WHEN j.readable THEN CAST(coalesce(v.n, 0) AS INTEGER) END AS valid,
       CASE WHEN j.readable THEN CAST(json_array_length(j.txt) - coalesce(v.n, 0) AS INTEGER) END AS invalid,
       j.length = octet_length(j.content) AS length_matches
FROM judged j LEFT JOIN valid v USING (path)
"""

BRONZE_OBJECT_PATHS_SQL = """
WITH parts AS (
    SELECT path, modificationTime,
           regexp_extract(path, '^(.*)/KAFKA/topic=([^/]+)/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/'
                                || '(([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}))[.]json$',
                          ['root', 'topic', 'y', 'm', 'd', 'name', 'ny', 'nm', 'nd', 'h', 'mi', 's']) AS g
    FROM bronze_objects
),
typed AS (
    SELECT path, modificationTime, g.root, g.topic, TRY_CAST(g.y AS INTEGER) AS year, TRY_CAST(g.m AS INTEGER) AS month,
           TRY_CAST(g.d AS INTEGER) AS day, g.name,
           try(make_timestamptz(TRY_CAST(g.ny AS BIGINT), TRY_CAST(g.nm AS BIGINT), TRY_CAST(g.nd AS BIGINT),
                                TRY_CAST(g.h AS BIGINT), TRY_CAST(g.mi AS BIGINT), TRY_CAST(g.s AS DOUBLE), 'UTC'))
               AS landed_at
    FROM parts
),
dated AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ld FROM typed)
SELECT path, topic, year, month, day, landed_at,
       coalesce(year(ld) = year AND month(ld) = month AND day(ld) = day, false) AS consistent,
       modificationTime >= landed_at AS written_after,
       root || '/KAFKA/topic=' || topic || '/year=' || year(ld) || '/month=' || month(ld) || '/day=' || day(ld)
           || '/' || name || '.json' AS rebuilt_path
FROM dated
"""

BRONZE_BACKFILL_ARCHIVE_SQL = f"""
SELECT e.path AS source_path, e.position, e.element AS payload, p.landed_at AS ingested_at,
       year(p.landed_at AT TIME ZONE 'UTC') AS year, month(p.landed_at AT TIME ZONE 'UTC') AS month,
       day(p.landed_at AT TIME ZONE 'UTC') AS day
FROM ({ARCHIVE_ELEMENTS_SQL}) e JOIN ({BRONZE_OBJECT_PATHS_SQL}) p USING (path)
"""
