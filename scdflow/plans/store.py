"""A type-2 dimension kept on Parquet as one commit per merged batch.

A commit writes only what its batch changes, into a folder of its own, sorted by
``change``:

``open``     new versions that are current when the batch ends;
``history``  new versions that arrive already closed;
``close``    surrogate keys and end dates of rows that were current before.

Readers apply close-outs to open rows by surrogate key.  Once the changes outweigh
the open rows they apply to, a commit without a batch folds them: it writes the rows
that are still current and, a last time, those closed since the fold before.

``<root>/_commits/<n>`` is written last.  It names the batch, its folder and the log
positions it reached, and it is created only while its number is free: of two
writers one gets the number, and the other merges again on top of what the first
has changed.  A batch that has been committed changes nothing when merged again, and
a folder that no commit names is never read.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdflow.functions.dates import as_date
from scdflow.operators.scd2 import filter_current, merge_changes, with_close_outs
from scdflow.sources.storage import list_below, read_text, write_text
from scdflow.sources.tables import TASK_ROWS, by_folder, small_tasks
from scdflow.spec import CUSTOMER, DimensionSpec

BASE_BATCH = "base"
#: Fewest and most commits between two folds.
FOLD_AFTER = 64
FOLD_AT_LATEST = 1000


class DimensionStore:
    """The commits of one dimension under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec = CUSTOMER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self._known: dict[str, dict] = {}

    def commits(self) -> list[dict]:
        """All commits in the order they were made: ``number``, ``batch``, ``source``, ``positions``, ``folder``, ``changed``.

        ``changed`` counts rows opened or closed, for commits of one plan all with the first.
        """
        names = [name for name in list_below(self.spark, f"{self.root}/_commits", "*") if name.isdigit()]
        for name in names:
            if name not in self._known:
                self._known[name] = json.loads(read_text(self.spark, f"{self.root}/_commits/{name}"))
        return [self._known[name] for name in names]

    def has(self, batch_id: str) -> bool:
        """Whether a batch has been committed."""
        return any(c["batch"] == batch_id for c in self.commits())

    def _write(self, changes: DataFrame, days: int = 1) -> dict[str, dict]:
        """Write changes by ``batch_day``; returns the commit fields of each day that has any."""
        attempt, seen = f"{self.root}/changes-{uuid.uuid4().hex[:12]}", Observation()
        changes = changes.observe(seen, F.count_if(F.col("change") != "history").alias("changed"))
        changes = changes.hint("rebalance", "batch_day") if days == 1 else by_folder(changes, days, self.spec.surrogate, "batch_day")
        order = [c for c in self.spec.attributes if c in changes.columns]
        with small_tasks(self.spark):
            changes.sortWithinPartitions("batch_day", "change", *order).write.partitionBy("batch_day").parquet(attempt)
        written = [name.split("=", 1)[1] for name in list_below(self.spark, attempt, "batch_day=*")]
        if not written:  # Spark notes nothing for a plan that it finds empty
            return {}
        changed = [seen.get["changed"], *[0] * len(written)]
        return {day: {"folder": f"{attempt}/batch_day={day}", "changed": n} for day, n in zip(written, changed)}

    def _commit(self, number: int, batch_id: str | None, written: dict | None, positions: list[dict] | None = None,
                source: str | None = None) -> bool:
        """Create commit ``number``; False when another writer has taken it."""
        entry = {"number": number, "batch": batch_id, "source": source, "positions": positions or []}
        return write_text(self.spark, f"{self.root}/_commits/{number:010d}", json.dumps(entry | (written or {"folder": None, "changed": 0})))

    def initialize(self, stored: DataFrame | None = None) -> None:
        """Seed the store with a stored dimension (or nothing); a no-op once seeded."""
        if self.commits():
            return
        written = {}
        if stored is not None:
            kind = F.when(F.col(self.spec.flag) == 1, "open").otherwise("history")
            written = self._write(stored.select(*self.spec.columns, F.lit(BASE_BATCH).alias("batch_day"), kind.alias("change")))
        self._commit(0, BASE_BATCH, written.get(BASE_BATCH))

    def _read(self, commits: list[dict], change: str) -> DataFrame:
        folders = [c["folder"] for c in commits if c["folder"]]
        if not folders:
            return self.spark.createDataFrame([], self.spec.schema)
        schema = T.StructType([*self.spec.schema.fields, T.StructField("change", T.StringType())])
        return self.spark.read.schema(schema).parquet(*folders).where(F.col("change") == change).select(*self.spec.columns)

    def _since_fold(self, commits: list[dict]) -> list[dict]:
        """The last fold, or the first commit, and all after it."""
        last = max((at for at, c in enumerate(commits) if c["batch"] is None), default=0)
        return commits[last:]

    def _opened(self, commits: list[dict]) -> DataFrame:
        """Rows opened since the last fold, as they are now: current, or closed by a later commit."""
        fold, *later = self._since_fold(commits) or [None]
        if not later:
            return self._read(commits and [fold], "open")
        return with_close_outs(self._read([fold, *later], "open"), self._read(later, "close"), self.spec, self._parts(fold, later))

    def _parts(self, fold: dict, later: list[dict]) -> int | None:
        """Into how many parts to deal open rows to close them, so that a task's share does not grow with the dimension.

        None where Spark's own number is enough, or where the close-outs are so few
        that it may send them to all tasks rather than deal out the open rows.
        """
        changed = sum(c["changed"] for c in later)
        parts = -(-(fold["changed"] + changed) // TASK_ROWS)
        return parts if changed > TASK_ROWS and parts > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else None

    def current(self) -> DataFrame:
        """The current rows."""
        return filter_current(self._opened(self.commits()), self.spec)

    def merge_days(self, records: DataFrame, batch_ids: dict[str, str], positions: list[dict] | None = None,
                   source: str | None = None) -> bool:
        """Merge daily batches, one commit each, from one plan; False when all were committed before.

        ``records`` are valid records with their ``batch_day``; ``batch_ids`` names
        the batch of each day (``yyyy-MM-dd``).  ``positions`` are the log positions
        reached and ``source`` what the batches were read from; they are kept with
        the commits.
        """
        merged = False
        while True:
            commits = self.commits()
            done = {c["batch"] for c in commits}
            days = [day for day in sorted(batch_ids) if batch_ids[day] not in done]
            if not days:
                return merged
            if len(days) < len(batch_ids):
                records = records.where(F.col("batch_day").isin([as_date(day) for day in days]))
            written = self._write(merge_changes(self._opened(commits), records, self.spec), len(days))
            first = commits[-1]["number"] + 1 if commits else 0
            for at, day in enumerate(days):
                if not self._commit(first + at, batch_ids[day], written.get(day), positions, source):
                    break
                merged = True
            self._fold_if_due()

    def merge(self, batch_id: str, records: DataFrame, day: dt.date | str, positions: list[dict] | None = None,
              source: str | None = None) -> bool:
        """Merge one batch of valid records processed on ``day``; False when already committed."""
        day = as_date(day)
        return self.merge_days(records.withColumn("batch_day", F.lit(day)), {day.isoformat(): batch_id}, positions, source)

    def close_out(self, batch_id: str, closes: DataFrame) -> bool:
        """Close current rows by surrogate key on their end date, without touching any other row; False when already committed."""
        while not self.has(batch_id):
            commits = self.commits()
            changes = closes.groupBy(self.spec.surrogate).agg(F.min(self.spec.valid_to).alias(self.spec.valid_to))
            written = self._write(changes.withColumns({"batch_day": F.lit("closed"), "change": F.lit("close")}))
            if self._commit(commits[-1]["number"] + 1 if commits else 0, batch_id, written.get("closed")):
                return True
        return False

    def _fold_if_due(self) -> None:
        base, *changes = self._since_fold(self.commits()) or [None]
        if len(changes) >= FOLD_AFTER and sum(c["changed"] for c in changes) >= base["changed"] or len(changes) >= FOLD_AT_LATEST:
            self.fold()

    def fold(self) -> None:
        """Apply all close-outs to the open rows for good; left to the next merge if another writer commits meanwhile."""
        commits = self.commits()
        kind = F.when(F.col(self.spec.flag) == 1, "open").otherwise("history")
        written = self._write(self._opened(commits).withColumns({"batch_day": F.lit("folded"), "change": kind}))
        self._commit(commits[-1]["number"] + 1, None, written.get("folded"))

    def positions(self) -> list[dict]:
        """The log positions that committed batches reached, as ledger rows."""
        return [p for c in self.commits() for p in c["positions"]]

    def read(self) -> DataFrame:
        """The whole dimension: versions that arrived closed or were folded, and those opened since the last fold."""
        commits = self.commits()
        return self._read(commits, "history").unionByName(self._opened(commits))
