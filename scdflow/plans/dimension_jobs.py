"""Jobs over the stored dimension: reads, audits and the producer's customer pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scdflow.functions.records import serialize_record
from scdflow.operators import dimension, sampling
from scdflow.plans.log_jobs import valid_records
from scdflow.sources.tables import read_table


def stored_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_dim")


def current_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row flagged current, as stored."""
    return dimension.current_rows(stored_dimension(spark, tables_dir))


def dim_as_of(spark: SparkSession, tables_dir: str, day: str = "2026-01-20") -> DataFrame:
    """Versions in force on a processing day."""
    return dimension.as_of(stored_dimension(spark, tables_dir), day)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's numbered version history."""
    return dimension.history(stored_dimension(spark, tables_dir))


def dim_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers breaking the dimension's invariants, one row per rule broken."""
    return dimension.integrity_check(stored_dimension(spark, tables_dir))


def dim_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated by a rerun under a new surrogate key."""
    return dimension.rerun_duplicates(stored_dimension(spark, tables_dir))


def dim_top_versioned_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The customers with the most stored versions."""
    return dimension.top_versioned_keys(stored_dimension(spark, tables_dir), k)


def dim_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per processing day: versions inserted, inserted closed and closed later."""
    return dimension.daily_changes(stored_dimension(spark, tables_dir))


def dim_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes each consecutive ever-open version really changed."""
    return dimension.attribute_changes(stored_dimension(spark, tables_dir))


def distinct_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attribute tuples among current rows: the producer's pool."""
    return sampling.distinct_current(stored_dimension(spark, tables_dir))


def one_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pool reduced to one attribute tuple per email."""
    pool = sampling.distinct_current(stored_dimension(spark, tables_dir))
    return sampling.one_row_per_key(pool)


def prospect_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects repeating one person and email under different ids."""
    return sampling.prospect_duplicates(read_table(spark, tables_dir, "prospects"))


def new_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects whose email is unknown to the dimension and the log."""
    return sampling.new_prospects(
        read_table(spark, tables_dir, "prospects"), stored_dimension(spark, tables_dir), valid_records(spark, tables_dir)
    )


def serialize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows as change-record JSON payloads, null attributes written as JSON null."""
    current = dimension.current_rows(stored_dimension(spark, tables_dir))
    return current.select("surrogate_key", serialize_record().alias("payload"))


# What the dimension jobs return, stated in SQL over the stored tables (DuckDB
# dialect), used by the tests as an independent statement of each result.
DIM_COLUMNS_SQL = "surrogate_key, nome, sobrenome, idade, email, data_cadastro, effective_date, end_date, is_current"

CURRENT_DIMENSION_SQL = f"SELECT {DIM_COLUMNS_SQL} FROM client_dim WHERE is_current = 1"

DIM_AS_OF_SQL = """
SELECT surrogate_key, email, nome, sobrenome, idade, data_cadastro, effective_date, end_date
FROM client_dim
WHERE effective_date <= DATE '2026-01-20' AND DATE '2026-01-20' < end_date
"""

CUSTOMER_HISTORY_SQL = """
SELECT email,
       CAST(row_number() OVER (PARTITION BY email
                               ORDER BY effective_date, end_date, data_cadastro, surrogate_key) AS INTEGER)
           AS version_no,
       surrogate_key, nome, sobrenome, idade, data_cadastro, effective_date, end_date, is_current,
       CAST(CASE WHEN end_date = DATE '2149-06-06' THEN NULL ELSE end_date - effective_date END AS INTEGER)
           AS days_in_force
FROM client_dim
"""

DIM_INTEGRITY_CHECK_SQL = """
WITH per_email AS (
    SELECT email,
           count(*) AS n,
           count(*) FILTER (WHERE is_current = 1) AS cur,
           count(*) FILTER (WHERE end_date = DATE '2149-06-06' AND is_current = 0) AS open_not_current,
           count(*) FILTER (WHERE is_current = 1 AND end_date <> DATE '2149-06-06') AS closed_current,
           count(*) FILTER (WHERE end_date < effective_date) AS inverted
    FROM client_dim GROUP BY email
),
spans AS (SELECT email, surrogate_key, effective_date, end_date FROM client_dim WHERE end_date > effective_date),
overlapping AS (
    SELECT a.email, count(DISTINCT a.surrogate_key) AS n
    FROM spans a JOIN spans b
      ON a.email = b.email AND a.surrogate_key <> b.surrogate_key
     AND a.effective_date < b.end_date AND b.effective_date < a.end_date
    GROUP BY a.email
)
SELECT email, 'no_current' AS rule, n AS rows FROM per_email WHERE cur = 0
UNION ALL SELECT email, 'many_current', cur FROM per_email WHERE cur > 1
UNION ALL SELECT email, 'open_not_current', open_not_current FROM per_email WHERE open_not_current > 0
UNION ALL SELECT email, 'closed_current', closed_current FROM per_email WHERE closed_current > 0
UNION ALL SELECT email, 'inverted', inverted FROM per_email WHERE inverted > 0
UNION ALL SELECT email, 'overlap', n FROM overlapping
"""

DIM_RERUN_DUPLICATES_SQL = """
SELECT email, nome, sobrenome, idade, data_cadastro, effective_date, end_date, is_current,
       count(*) AS copies,
       min(surrogate_key) AS keep_key,
       list_slice(list_sort(list(surrogate_key)), 2, count(*)) AS drop_keys
FROM client_dim
GROUP BY email, nome, sobrenome, idade, data_cadastro, effective_date, end_date, is_current
HAVING count(*) > 1
"""

DIM_DEDUPE_RERUNS_SQL = """
SELECT min(surrogate_key) AS surrogate_key, nome, sobrenome, idade, email, data_cadastro,
       effective_date, end_date, is_current
FROM client_dim
GROUP BY nome, sobrenome, idade, email, data_cadastro, effective_date, end_date, is_current
"""

DISTINCT_CURRENT_SQL = "SELECT DISTINCT nome, sobrenome, idade, email FROM client_dim WHERE is_current = 1"

ONE_ROW_PER_KEY_SQL = """
SELECT email, nome, sobrenome, idade FROM (
    SELECT *, row_number() OVER (PARTITION BY email
                                 ORDER BY nome DESC NULLS LAST, sobrenome DESC NULLS LAST,
                                          idade DESC NULLS LAST) AS r
    FROM (SELECT DISTINCT nome, sobrenome, idade, email FROM client_dim WHERE is_current = 1)
) WHERE r = 1
"""

DIM_TOP_VERSIONED_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, email) AS INTEGER) AS rank,
       email, versions, current_rows, first_day, last_day,
       CAST(versions AS DOUBLE) / (SELECT count(*) FROM client_dim) AS share
FROM (
    SELECT email, count(*) AS versions, count(*) FILTER (WHERE is_current = 1) AS current_rows,
           min(effective_date) AS first_day, max(effective_date) AS last_day
    FROM client_dim GROUP BY email
)
ORDER BY versions DESC, email
LIMIT 20
"""

DIM_DAILY_CHANGES_SQL = """
WITH days AS (
    SELECT effective_date AS day FROM client_dim
    UNION SELECT end_date FROM client_dim WHERE end_date <> DATE '2149-06-06'
)
SELECT d.day,
       (SELECT count(*) FROM client_dim c WHERE c.effective_date = d.day) AS inserted,
       (SELECT count(*) FROM client_dim c WHERE c.effective_date = d.day AND c.end_date = DATE '2149-06-06')
           AS inserted_open,
       (SELECT count(*) FROM client_dim c WHERE c.effective_date = d.day AND c.end_date = d.day)
           AS inserted_closed,
       (SELECT count(*) FROM client_dim c WHERE c.end_date = d.day AND c.effective_date < d.day) AS closed_later,
       (SELECT count(DISTINCT email) FROM client_dim c WHERE c.effective_date = d.day) AS emails
FROM days d
"""

DIM_ATTRIBUTE_CHANGES_SQL = """
SELECT email, surrogate_key, prev_key, effective_date,
       nome IS DISTINCT FROM prev_nome AS nome_changed,
       sobrenome IS DISTINCT FROM prev_sobrenome AS sobrenome_changed,
       idade IS DISTINCT FROM prev_idade AS idade_changed,
       NOT (nome IS DISTINCT FROM prev_nome OR sobrenome IS DISTINCT FROM prev_sobrenome
            OR idade IS DISTINCT FROM prev_idade) AS unchanged,
       data_cadastro < prev_data_cadastro AS date_moved_back
FROM (
    SELECT *,
           lag(surrogate_key) OVER w AS prev_key, lag(nome) OVER w AS prev_nome,
           lag(sobrenome) OVER w AS prev_sobrenome, lag(idade) OVER w AS prev_idade,
           lag(data_cadastro) OVER w AS prev_data_cadastro
    FROM client_dim
    WHERE end_date > effective_date
    WINDOW w AS (PARTITION BY email ORDER BY effective_date, data_cadastro, surrogate_key)
)
WHERE prev_key IS NOT NULL
"""

PROSPECT_DUPLICATES_SQL = """
SELECT min(prospect_id) AS first_id, email, nome, sobrenome, idade, count(*) AS copies,
       list_sort(list(prospect_id)) AS ids, min(captured_at) AS first_captured_at
FROM prospects
GROUP BY nome, sobrenome, idade, email
HAVING count(*) > 1
"""

CURRENT_AND_CLOSED_SQL = f"SELECT {DIM_COLUMNS_SQL} FROM client_dim"

SERIALIZE_RECORDS_SQL = """
SELECT surrogate_key,
       CAST(json_object('nome', nome, 'sobrenome', sobrenome, 'idade', idade, 'email', email,
                        'data_cadastro', strftime(data_cadastro, '%Y-%m-%d')) AS VARCHAR) AS payload
FROM client_dim WHERE is_current = 1
"""
