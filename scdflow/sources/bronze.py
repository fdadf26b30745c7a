"""The bronze layer: raw messages landed as JSON Lines, and the legacy archive.

Layout: ``<root>/topic=T/year=Y/month=M/day=D/batch_id=B/part-*.json`` with
unpadded date parts taken from the ingestion time.  Each landed batch writes
its folders with dynamic partition overwrite (a retried batch replaces its own
folders and nothing else) and then drops a ``_SUCCESS`` marker in each of them;
readers only look at marked folders, so a half-written batch is never read.

The legacy archive held one JSON array per object, named
``<yyyy-MM-dd HH:mm:ss>.json``.  Those names contain colons, which Hadoop paths
reject, so archived objects are read from a binary-file listing
(``path``, ``modificationTime``, ``length``, ``content``) and converted to the
line-per-record layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdflow.functions.dates import date_parts, utc_date
from scdflow.functions.records import decode_utf8, json_type, parse_json_text
from scdflow.sources.storage import _fs, mark_committed

#: Offsets of a log partition that go to one file of a folder.
FILE_OFFSETS = 1_000_000

PARTITIONS = ["topic", "year", "month", "day", "batch_id"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("payload_bytes", T.BinaryType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def landing_rows(batch: DataFrame, ingested_at: Column, batch_id: Column | str) -> DataFrame:
    """Messages (``topic``, ``partition``, ``msg_offset``, ``ts``, ``value``) shaped as bronze rows."""
    bid = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    day = utc_date(ingested_at)
    return batch.select(
        "partition",
        "msg_offset",
        "ts",
        decode_utf8("value").alias("payload"),
        F.col("value").alias("payload_bytes"),
        ingested_at.alias("ingested_at"),
        "topic",
        *[c.alias(n) for n, c in date_parts(day).items()],
        bid.cast("string").alias("batch_id"),
    )


#: Timestamps in full; Spark's JSON writer would cut them to milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land(rows: DataFrame, root: str) -> list[str]:
    """Write bronze rows as JSON Lines and mark every folder written; returns those folders.

    Binary payloads are written base64-encoded, the JSON writer's encoding of
    BINARY, and decode back unchanged.  The folders are noted while writing, so the
    rows are read once.
    """
    spark, noted = rows.sparkSession, Observation()
    if rows.isEmpty():  # Spark notes nothing for a plan that it finds empty
        return []
    spread_key = F.pmod(F.xxhash64("partition", F.floor(F.col("msg_offset") / FILE_OFFSETS)), F.lit(1 << 20))
    (
        rows.observe(noted, F.collect_set(F.struct(*PARTITIONS)).alias("folders"))
        .repartition(*PARTITIONS, spread_key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("timestampFormat", MICROSECONDS)
        .partitionBy(*PARTITIONS)
        .json(root)
    )
    folders = [
        f"{root}/topic={r['topic']}/year={r['year']}/month={r['month']}/day={r['day']}/batch_id={r['batch_id']}"
        for r in noted.get["folders"]
    ]
    for folder in folders:
        mark_committed(spark, folder)
    return folders


def committed_folders(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                      day: int | None = None, batch_id: str = "*") -> list[str]:
    """Marked bronze folders, optionally of one ingestion day or batch only (others are not listed)."""
    y = "*" if year is None else str(year)
    m = "*" if month is None else str(month)
    d = "*" if day is None else str(day)
    pattern = f"{root}/topic=*/year={y}/month={m}/day={d}/batch_id={batch_id}/_SUCCESS"
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath) or []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


def read_bronze(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                day: int | None = None, batch_id: str = "*") -> DataFrame:
    """Landed rows of every committed folder (or of one ingestion day or batch)."""
    folders = committed_folders(spark, root, year, month, day, batch_id)
    if not folders:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).option("basePath", root).json(folders)


# ---- the legacy archive -------------------------------------------------------

ARCHIVE_PATH = (
    r"^(.*)/KAFKA/topic=([^/]+)/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/"
    r"(([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}))\.json$"
)


def archive_paths(objects: DataFrame) -> DataFrame:
    """Split each archived object's location into topic, folder date and landing time."""
    def g(i: int) -> Column:
        return F.regexp_extract("path", ARCHIVE_PATH, i)

    def n(i: int) -> Column:
        return g(i).cast("int")

    landed = F.try_make_timestamp(n(7), n(8), n(9), n(10), n(11), n(12).cast("decimal(16,6)"), F.lit("UTC"))
    staged = objects.select(
        "path",
        "modificationTime",
        g(1).alias("_root"),
        g(2).alias("topic"),
        n(3).alias("year"),
        n(4).alias("month"),
        n(5).alias("day"),
        g(6).alias("_name"),
        landed.alias("landed_at"),
    )
    ld = utc_date("landed_at")
    parts = date_parts(ld)
    rebuilt = F.concat(
        F.col("_root"), F.lit("/KAFKA/topic="), F.col("topic"),
        F.lit("/year="), parts["year"].cast("string"),
        F.lit("/month="), parts["month"].cast("string"),
        F.lit("/day="), parts["day"].cast("string"),
        F.lit("/"), F.col("_name"), F.lit(".json"),
    )
    consistent = (parts["year"] == F.col("year")) & (parts["month"] == F.col("month")) & (parts["day"] == F.col("day"))
    return staged.select(
        "path",
        "topic",
        "year",
        "month",
        "day",
        "landed_at",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
        (F.col("modificationTime") >= F.col("landed_at")).alias("written_after"),
        rebuilt.alias("rebuilt_path"),
    )


def archive_arrays(objects: DataFrame) -> DataFrame:
    """Each object with ``elements``: its JSON array as variants, null when not a readable array.

    ``texts`` holds the same elements as JSON text in the order written
    (object keys keep their order, escapes are resolved); a variant prints
    object keys sorted.
    """
    text = decode_utf8("content")
    staged = objects.withColumn("_v", parse_json_text(text))
    readable = F.coalesce(json_type(F.col("_v")).startswith("ARRAY"), F.lit(False))
    return staged.withColumns(
        {
            "elements": F.when(readable, F.try_variant_get("_v", "$", "array<variant>")),
            "texts": F.when(readable, F.from_json(text, "array<string>")),
        }
    ).drop("_v")


def archive_elements(objects: DataFrame) -> DataFrame:
    """One row per element of every readable archived array.

    Columns: ``path``, ``position`` (0-based), ``element`` (variant) and
    ``element_text``, the element as JSON text as written.
    """
    arrays = archive_arrays(objects).where(F.col("elements").isNotNull())
    exploded = arrays.select("path", "texts", F.posexplode("elements").alias("position", "element"))
    nested = json_type(F.col("element")).startswith("OBJECT") | json_type(F.col("element")).startswith("ARRAY")
    as_written = F.element_at("texts", F.col("position") + 1)
    return exploded.select(
        "path",
        F.col("position").cast("int").alias("position"),
        "element",
        F.when(nested, as_written).otherwise(F.to_json("element")).alias("element_text"),
    )
