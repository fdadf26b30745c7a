"""Jobs on copies of the dimension that are laid out for one kind of question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.operators import scd2, validation
from scdflow.plans.merge_jobs import day_messages
from scdflow.sources import layout
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table
from scdflow.spec import CUSTOMER

#: Versions in a bucket or a file, on average.
BUCKET_ROWS = 1_000_000
FILE_ROWS = 1_000_000


def _parts(dim: DataFrame, rows: int) -> int:
    return -(-dim.count() // rows) or 1


def superseded_from_buckets(spark: SparkSession, tables_dir: str, day: str = "2026-02-01", bucket_rows: int = BUCKET_ROWS,
                            workspace: str | None = None) -> DataFrame:
    """The stored rows that a day's batch closes, found in a copy bucketed by email: only the batch is shuffled."""
    workspace = workspace or fresh_location(spark, "bucketed_dimension")
    dim = read_table(spark, tables_dir, "client_dim").select(*CUSTOMER.columns)
    bucketed = layout.write_bucketed(dim, CUSTOMER.key, _parts(dim, bucket_rows), f"{workspace}/dim")
    batch = validation.valid_records(day_messages(read_table(spark, tables_dir, "crm_topic"), day))
    return scd2.superseded_rows(bucketed, batch, day)


def dim_find_customer(spark: SparkSession, tables_dir: str, email: str = "sem.email@lojas-parceiras.example",
                      file_rows: int = FILE_ROWS, workspace: str | None = None) -> DataFrame:
    """All versions of one customer, from a copy in which Bloom filters tell where an email can't be."""
    workspace = workspace or fresh_location(spark, "searchable_dimension")
    dim = read_table(spark, tables_dir, "client_dim").select(*CUSTOMER.columns)
    files = _parts(dim, file_rows)
    layout.write_with_bloom_filter(dim.repartition(files, CUSTOMER.key), CUSTOMER.key, min(file_rows, dim.count()), f"{workspace}/dim")
    return spark.read.parquet(f"{workspace}/dim").where(F.col(CUSTOMER.key) == email)


def dim_write_z_ordered(spark: SparkSession, tables_dir: str, file_rows: int = FILE_ROWS, workspace: str | None = None) -> DataFrame:
    """The dimension written so that filters on the name and on the processing day both skip most files."""
    workspace = workspace or fresh_location(spark, "z_ordered_dimension")
    dim = read_table(spark, tables_dir, "client_dim").select(*CUSTOMER.columns)
    layout.write_z_ordered(dim, ("nome", CUSTOMER.valid_from), _parts(dim, file_rows), f"{workspace}/dim")
    return spark.read.parquet(f"{workspace}/dim")


# What the search returns, stated in SQL over the stored table (DuckDB dialect).
DIM_FIND_CUSTOMER_SQL = f"SELECT {', '.join(CUSTOMER.columns)} FROM client_dim WHERE email = 'sem.email@lojas-parceiras.example'"
