"""URL filter lists as a sorted array of digests.

A rule names a host and the beginning of a path, as in ``example.org/news/``, and
fits that host and its subdomains.  The list is written as sorted 64-bit xxhash
digests with the rules' texts beside them.  Every executor fetches it once and maps
it into memory, so its tasks share one copy and lists larger than their memory work.

A URL is judged by looking up all rules that could fit it: the endings of its host,
each with the beginnings of its path that are as long as some rule's.  A digest that
is found counts only if the rule's stored text is the one looked up.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdflow.sources.storage import fresh_location
from scdflow.sources.tables import read_table

#: Rules and verdicts of :func:`judged_pages`.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: Rules in one file of a list.
FILE_RULES = 5_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, A to Z in lower case, and its path without query and fragment; both empty for a null or one without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


@F.udf(T.LongType(), useArrow=True)
def _digest(rule: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(rule)).view(np.int64))


def publish_rules(rules: DataFrame) -> list[str]:
    """Write ``(rule, verdict)`` rows as a list and hand it to all executors; returns the names of its files.

    Null and empty rules are left out.  Of a rule's different verdicts ``block`` counts.
    """
    spark, path = rules.sparkSession, fresh_location(rules.sparkSession, "url-rules")
    cut = F.instr("rule", "/")
    host = F.when(cut > 0, F.substr("rule", F.lit(1), cut - 1)).otherwise(F.col("rule"))
    named = F.concat(F.translate(host, _UPPER, _LOWER), F.when(cut > 0, F.substr("rule", cut)).otherwise(""))
    listed = rules.where("rule <> ''").groupBy(named.alias("rule")).agg(F.max("verdict").alias("verdict"))
    listed = listed.withColumn("digest", _digest("rule")).repartitionByRange("digest").sortWithinPartitions("digest")
    listed.write.option("maxRecordsPerFile", FILE_RULES).parquet(path)
    files = [row[0] for row in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()]
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[1] for file in files]


class RuleList:
    """One file of a list, mapped into memory."""

    def __init__(self, name: str):
        folder = f"{SparkFiles.get(name)}.unpacked"
        if not os.path.isdir(folder):
            self._unpack(SparkFiles.get(name), folder)
        self.digests, self.ends, self.texts, self.sizes = (
            np.load(f"{folder}/{part}.npy", mmap_mode="r") for part in ("digests", "ends", "texts", "sizes"))

    @staticmethod
    def _unpack(file: str, folder: str) -> None:
        """Lay out a fetched file for mapping; of several tasks that do so at once, one wins."""
        table = pq.read_table(file)
        texts = [f"{rule} {verdict}".encode() for rule, verdict in zip(table["rule"].to_pylist(), table["verdict"].to_pylist())]
        hosts, slashes, paths = zip(*[rule.partition("/") for rule in table["rule"].to_pylist()])
        draft = tempfile.mkdtemp(dir=os.path.dirname(folder))
        np.save(f"{draft}/digests.npy", table["digest"].to_numpy())
        np.save(f"{draft}/ends.npy", np.cumsum([0, *map(len, texts)]))
        np.save(f"{draft}/texts.npy", np.frombuffer(b"".join(texts), np.uint8))
        sizes = {(host.count("."), len(slash) + len(path)) for host, slash, path in zip(hosts, slashes, paths)}
        np.save(f"{draft}/sizes.npy", np.array(sorted(sizes)))
        try:
            os.rename(draft, folder)
        except OSError:
            if not os.path.isdir(folder):
                raise

    def look_up(self, digests: np.ndarray, rules: list[str]) -> Iterator[tuple[int, str]]:
        """The places of ``rules`` that are on the list, each with its verdict."""
        found = np.searchsorted(self.digests, digests)
        for at in np.flatnonzero(self.digests[np.minimum(found, len(self.digests) - 1)] == digests):
            row = found[at]
            while row < len(self.digests) and self.digests[row] == digests[at]:  # different rules may share a digest
                rule, _, verdict = self.texts[self.ends[row]:self.ends[row + 1]].tobytes().decode().rpartition(" ")
                if rule == rules[at]:
                    yield at, verdict
                row += 1


def _fitting(host: str, path: str, sizes: dict[int, list[int]]) -> Iterator[str]:
    """The rules of the given sizes (dots of the host, lengths of the path) that would fit a URL."""
    starts = [0, *(at + 1 for at, c in enumerate(host) if c == ".")] if host else []
    for dots, lengths in sizes.items():
        if dots < len(starts):
            ending = host[starts[-1 - dots]:]
            for length in lengths:
                if length <= len(path):
                    yield ending + path[:length]


def judge_urls(pages: DataFrame, files: list[str], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``: each page's longest fitting rule and its verdict, or ``default`` where none fits.

    ``pages`` has ``page_id`` and ``url``.  Of rules of equal length the one with the
    longer host wins.  A null, empty or broken URL has an empty host and fits no rule.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [RuleList(name) for name in files]
        sizes: dict[int, set[int]] = {}
        for dots, length in (pair for one in lists for pair in one.sizes.tolist()):
            sizes.setdefault(dots, set()).add(length)
        for batch in batches:
            rows, rules = [], []
            for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                for rule in _fitting(host, path, sizes):
                    rows.append(row)
                    rules.append(rule)
            digests = np.array([xxhash.xxh64_intdigest(rule) for rule in rules], np.uint64).view(np.int64)
            best: dict[int, tuple] = {}
            for one in lists if rules else []:
                for at, verdict in one.look_up(digests, rules):
                    rank = (len(rules[at]), len(rules[at].partition("/")[0]), rules[at], verdict)
                    best[rows[at]] = max(best.get(rows[at], rank), rank)
            found = [best.get(row, (0, 0, None, default)) for row in range(batch.num_rows)]
            columns = [*batch.columns, pa.array([f[2] for f in found], pa.string()), pa.array([f[3] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    schema = T.StructType([*parts.schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return parts.mapInArrow(judge, schema)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict by ``RULES``."""
    files = publish_rules(spark.createDataFrame(RULES, "rule string, verdict string"))
    return judge_urls(read_table(spark, tables_dir, "pages"), files)


# What the pages' verdicts are, stated in SQL over the stored table (DuckDB dialect).
JUDGED_PAGES_SQL = f"""
WITH rules(rule, rule_verdict) AS (VALUES {", ".join(map(str, RULES))}),
rests AS (SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), '{_UPPER}', '{_LOWER}') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests
),
best AS (
    SELECT page_id, max_by(rule, length(rule)) AS rule, max_by(rule_verdict, length(rule)) AS verdict
    FROM parts JOIN rules ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
                         AND starts_with(path, substr(rule, instr(rule, '/')))
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN best USING (page_id)
"""
