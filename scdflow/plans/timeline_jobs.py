"""Jobs that ask the merged dimension about days, and the repair of a batch merged on the wrong one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scdflow.functions.dates import utc_date
from scdflow.operators import timeline
from scdflow.plans.merge_jobs import SCD2_MERGE_SQL, scd2_replay
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table, small_tasks


def merged_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the whole log, written once so that its readers don't merge again."""
    path = fresh_location(spark, "merged_dimension")
    with small_tasks(spark):
        scd2_replay(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def customer_base_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, growth and mean age of the customer base on each day."""
    return timeline.base_daily(merged_dimension(spark, tables_dir))


def prospect_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each prospect, what was known of the customer on the day the prospect was captured."""
    prospects = read_table(spark, tables_dir, "prospects").select(
        "prospect_id", "email", utc_date("captured_at").alias("captured_day")
    )
    return timeline.version_on(prospects, merged_dimension(spark, tables_dir), "captured_day")


def dim_bitemporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's history along both registration and processing day."""
    return timeline.bitemporal(merged_dimension(spark, tables_dir))


def dim_restatement(spark: SparkSession, tables_dir: str, late_day: str = "2026-01-20", true_day: str = "2026-01-15",
                    target: str | None = None) -> DataFrame:
    """Write the stored dimension anew as if the late batch had been merged on its own day."""
    target = target or fresh_location(spark, "restated_dimension")
    timeline.restate(read_table(spark, tables_dir, "client_dim"), late_day, true_day).write.parquet(target)
    return spark.read.parquet(target)


# What the jobs return, stated in SQL over the stored tables (DuckDB dialect).
CUSTOMER_BASE_DAILY_SQL = f"""
WITH dim AS ({SCD2_MERGE_SQL}),
days AS (
    SELECT CAST(unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY)) AS DATE) AS day FROM dim
),
held AS (SELECT * FROM dim WHERE effective_date < end_date),
firsts AS (SELECT email, min(effective_date) AS day FROM held GROUP BY email)
SELECT d.day, count(DISTINCT h.email) AS customers,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS joined,
       count(h.email) AS versions, avg(h.idade) AS mean_idade
FROM days d LEFT JOIN held h ON h.effective_date <= d.day AND d.day < h.end_date
GROUP BY d.day
"""

PROSPECT_CUSTOMER_VERSIONS_SQL = f"""
WITH dim AS ({SCD2_MERGE_SQL}),
asked AS (SELECT prospect_id, email, CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS captured_day FROM prospects)
SELECT a.prospect_id, a.email, a.captured_day, d.email IS NOT NULL AS known, d.surrogate_key, d.nome, d.sobrenome,
       d.idade, d.data_cadastro, d.effective_date, d.end_date
FROM asked a LEFT JOIN dim d ON d.email = a.email AND d.effective_date <= a.captured_day AND a.captured_day < d.end_date
QUALIFY row_number() OVER (
    PARTITION BY a.prospect_id
    ORDER BY d.effective_date DESC NULLS LAST, d.data_cadastro DESC NULLS LAST, d.end_date DESC NULLS LAST,
             d.nome DESC NULLS LAST, d.sobrenome DESC NULLS LAST, d.idade DESC NULLS LAST, d.surrogate_key DESC NULLS LAST
) = 1
"""

# What was known on each day of a change is worked out in full; equal neighbours are then joined.
DIM_BITEMPORAL_SQL = f"""
WITH dim AS ({SCD2_MERGE_SQL}),
days AS (SELECT DISTINCT email, effective_date AS known FROM dim),
told AS (
    SELECT y.email, y.known, d.data_cadastro AS valid_from, d.nome, d.sobrenome, d.idade
    FROM days y JOIN dim d ON d.email = y.email AND d.effective_date <= y.known
    QUALIFY row_number() OVER (
        PARTITION BY y.email, y.known, d.data_cadastro
        ORDER BY d.effective_date DESC, d.end_date DESC, d.nome DESC NULLS LAST, d.sobrenome DESC NULLS LAST, d.idade DESC NULLS LAST
    ) = 1
),
states AS (SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY email, known ORDER BY valid_from), DATE '2149-06-06') AS valid_to FROM told),
changes AS (
    SELECT * FROM states
    QUALIFY row(valid_to, nome, sobrenome, idade)
            IS DISTINCT FROM lag(row(valid_to, nome, sobrenome, idade)) OVER (PARTITION BY email, valid_from ORDER BY known)
)
SELECT email, valid_from, valid_to, known AS known_from,
       coalesce(lead(known) OVER (PARTITION BY email, valid_from ORDER BY known), DATE '2149-06-06') AS known_to, nome, sobrenome, idade
FROM changes
"""
