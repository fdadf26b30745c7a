"""scdflow: change-record ingestion and type-2 slowly changing dimensions on Spark.

Producers publish one JSON customer record per log message.  The jobs in this
package land those messages in a date-partitioned raw ("bronze") layer, keep an
offset ledger of how far each topic partition has been consumed, validate and
type the records, and merge them into a versioned customer dimension that keeps
every version, holds one current row per business key and files late arrivals
as closed history.

Everything is a DataFrame transformation; I/O sits at the edges in
``scdflow.sources`` and the end-to-end jobs live in ``scdflow.plans`` and
``scdflow.streaming``.
"""

from scdflow.spec import CUSTOMER, DimensionSpec, OPEN_END

__all__ = ["CUSTOMER", "DimensionSpec", "OPEN_END"]
