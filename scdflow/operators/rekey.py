"""A dimension under a better key than the email as it was written.

Spellings of one email, which differ in letter case or outer white space, become one
customer.  Behind an address that many people share, each person becomes a customer.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdflow.operators.reports import fold_email
from scdflow.sources.tables import shuffle_parts
from scdflow.spec import OPEN_END

SHARED_ADDRESSES = ("sem.email@lojas-parceiras.example",)

#: Columns that decide between a customer's rows of one day, the greatest first.
ORDER = ("data_cadastro", "end_date", "nome", "sobrenome", "idade", "email", "surrogate_key")
#: Stands for a missing processing day, which comes first.
BEFORE_ALL = dt.date(1000, 1, 1)


@F.udf(T.StringType(), useArrow=True)
def composed(text: str | None) -> str | None:
    """Text with every accent joined to its letter where Unicode has such a letter."""
    return None if text is None else unicodedata.normalize("NFC", text)


def customer_key(shared: tuple[str, ...] = SHARED_ADDRESSES) -> Column:
    """16 bytes, the same for all rows of a customer: from the email, behind a shared address also from first name and surname."""
    email = fold_email("email")
    is_shared = F.array_contains(F.array(*[fold_email(F.lit(a)) for a in shared]), email) if shared else F.lit(False)
    names = [F.when(is_shared, fold_email(composed(F.when(is_shared, F.col(c))))) for c in ("nome", "sobrenome")]
    return F.unhex(F.md5(F.to_json(F.struct(email.alias("email"), *names), {"ignoreNullFields": "false"})))


def rekeyed(dim: DataFrame, shared: tuple[str, ...] = SHARED_ADDRESSES) -> DataFrame:
    """``dim`` with ``customer_key``, each customer's rows merged afresh by processing day.

    Of a day's rows the one with the latest registration becomes current unless the
    current one is later still.  All others count as closed on arrival.

    Whole rows are shuffled once, by customer and day; a customer's days meet as one
    small row each.
    """
    # Both are never null, so the join adds no filter to one side and the two sides share one shuffle.
    day = {"customer_key": F.coalesce(customer_key(shared), F.lit(b"")), "_day": F.coalesce("effective_date", F.lit(BEFORE_ALL))}
    greatest = F.max(F.struct(*ORDER)).over(Window.partitionBy(*day))
    rows = dim.withColumns(day).repartition(shuffle_parts(dim.sparkSession), *day).withColumn("_wins", F.col("surrogate_key").eqNullSafe(greatest["surrogate_key"]))
    winners = rows.where("_wins").select(*day, "data_cadastro", "effective_date")
    by_day = Window.partitionBy("customer_key").orderBy("_day")
    latest = F.max("data_cadastro").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    accepted = winners.withColumn("latest", latest).where("latest is null or data_cadastro >= latest")
    opened = accepted.select(*day, F.coalesce(F.lead("effective_date").over(by_day), F.lit(OPEN_END)).alias("_until"))
    until = F.coalesce(F.when(F.col("_wins"), F.col("_until")), "effective_date")
    rows = rows.join(opened, [*day], "left").withColumns({"end_date": until, "is_current": (until == F.lit(OPEN_END)).cast("int")})
    return rows.withColumn("customer_key", F.lower(F.hex("customer_key"))).drop("_until", "_wins", "_day")
