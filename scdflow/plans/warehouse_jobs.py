"""Keeping an external warehouse's copy of the customer dimension up to date.

A job stages what the copy lacks in two tables, ``staged_close_outs`` and
``staged_inserts``.  Loaded into the warehouse (``sources/database.py`` appends them
over JDBC), they are applied by one statement each.  Close-outs name rows by surrogate
key and inserts are keyed the same on every run, so a sync that broke off halfway is
repeated whole, and applying it twice changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scdflow.operators import validation
from scdflow.operators.scd2 import net_changes
from scdflow.plans.merge_jobs import SCD2_MERGE_SQL
from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table
from scdflow.spec import CUSTOMER

APPLY_CLOSE_OUTS = """
UPDATE client_dim SET is_current = 0,
       end_date = (SELECT s.end_date FROM staged_close_outs s WHERE s.surrogate_key = client_dim.surrogate_key)
WHERE surrogate_key IN (SELECT surrogate_key FROM staged_close_outs)
"""

ADD_INSERTS = f"""
INSERT INTO client_dim ({", ".join(CUSTOMER.columns)})
SELECT {", ".join(CUSTOMER.columns)} FROM staged_inserts s
WHERE NOT EXISTS (SELECT 1 FROM client_dim d WHERE d.surrogate_key = s.surrogate_key)
"""


def stage_sync(changes: DataFrame, staging: str) -> DataFrame:
    """Write close-outs and inserts to their staging tables below ``staging``; returns both as staged."""
    spark = changes.sparkSession
    changes.write.mode("overwrite").partitionBy("action").parquet(f"{staging}/changes")
    staged = spark.read.schema(changes.schema).parquet(f"{staging}/changes")
    for action, table in (("close", "staged_close_outs"), ("insert", "staged_inserts")):
        staged.where(staged["action"] == action).drop("action").write.mode("overwrite").parquet(f"{staging}/{table}")
    return staged.select(*changes.columns)


def warehouse_sync(spark: SparkSession, tables_dir: str, staging: str | None = None) -> DataFrame:
    """Stage what a warehouse that holds the stored dimension needs to hold the merged one."""
    records = validation.valid_records(read_table(spark, tables_dir, "crm_topic"))
    changes = net_changes(read_table(spark, tables_dir, "client_dim"), records)
    return stage_sync(changes, staging or fresh_location(spark, "warehouse_sync"))


# The changes of a sync, stated in SQL over the stored tables (DuckDB dialect).
WAREHOUSE_SYNC_SQL = f"""
SELECT CASE WHEN c.surrogate_key IS NULL THEN 'insert' ELSE 'close' END AS action, m.*
FROM ({SCD2_MERGE_SQL}) m LEFT JOIN client_dim c USING (surrogate_key)
WHERE c.surrogate_key IS NULL OR c.end_date <> m.end_date OR c.is_current <> m.is_current
"""
