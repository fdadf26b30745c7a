"""Exact top-k inner-product search over integer vectors with MaxScore pruning.

A vector's dimensions are the terms of a query.  Each term can add at most a known
bound to a candidate's score.  Terms whose bounds together can't lift a candidate
into the current top k are non-essential: candidates are scored on the essential
terms first, for many queries in one matrix product, and the others are probed only
for candidates that can still compete.

Candidates are dealt over shards and queries over blocks of bounded size; every
pair of a shard and a block is one group of work, and the shards' best rows are
merged by a ranking over the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.llm.working_tables import written
from scdflow.sources.tables import read_table

TOP = 10
#: Rows of a shard and queries of a block, on average.
SHARD_ROWS = 20_000
BLOCK_QUERIES = 8000
#: Candidates scored in full to find a first score to beat, queries searched together, and terms probed at a time.
WARM_UP = 1000
QUERIES_AT_ONCE = 32
PROBED_TERMS = 8
#: The share of the score to beat that all non-essential terms together may add.
SPARE_SHARE = 0.25

_LOWEST = -(1 << 62)

_FOUND = "query_id long, query_copy int, vec_id long, copy int, score long"


class Shard:
    """Candidate vectors by term, with each term's extremes, which bound what it can add to a score."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray):
        self.postings, self.order = np.ascontiguousarray(vectors.T), order
        self.highest, self.lowest = self.postings.max(axis=1), self.postings.min(axis=1)

    def best_rows(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, score)`` of each query's ``k`` highest inner products, ties to the smaller ``order``.

        ``own`` holds for each query the row that is the query itself, or -1.
        """
        itself = np.flatnonzero(own >= 0)
        bounds = np.maximum(queries * self.highest, queries * self.lowest)
        terms = np.argsort(-bounds.sum(axis=0), kind="stable")
        left = np.zeros((len(queries), len(terms) + 1), dtype=bounds.dtype)  # what the terms from here on can add
        left[:, :-1] = bounds[:, terms][:, ::-1].cumsum(axis=1)[:, ::-1]

        to_beat = np.full(len(queries), _LOWEST, dtype=bounds.dtype)
        if len(self.order) > k:
            head = queries @ self.postings[:, :max(WARM_UP, k)]
            early = itself[own[itself] < head.shape[1]]
            head[early, own[early]] = _LOWEST
            to_beat = np.partition(head, -k, axis=1)[:, -k]
        at = int(np.argmax(np.append((left[:, :-1] <= SPARE_SHARE * to_beat[:, None]).all(axis=0), True)))

        scores = queries[:, terms[:at]] @ self.postings[terms[:at]]
        competing = scores >= (to_beat - left[:, at])[:, None]
        competing[itself, own[itself]] = False
        query, row = np.nonzero(competing)
        scores = scores[query, row]
        for at in range(at, len(terms), PROBED_TERMS):
            for term in terms[at:at + PROBED_TERMS]:
                scores = scores + queries[query, term] * self.postings[term, row]
            competing = scores + left[query, min(at + PROBED_TERMS, len(terms))] >= to_beat[query]
            query, row, scores = query[competing], row[competing], scores[competing]
        ranked = np.lexsort((self.order[row], -scores, query))
        query, row, scores = query[ranked], row[ranked], scores[ranked]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], row[first], scores[first]


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("query_copy", pa.int32()), ("vec_id", pa.int64()), ("copy", pa.int32()), ("score", pa.int64())])
    if not queries.num_rows or not shard.num_rows:
        return schema.empty_table()
    vectors, wanted = _matrix(shard), _matrix(queries)
    largest = float(np.abs(vectors).max()) * float(np.abs(wanted).max()) * vectors.shape[1]
    if largest < 1 << 52:  # then sums of floats are exact, and much faster
        vectors, wanted = vectors.astype(np.float64), wanted.astype(np.float64)
    ids, copies = shard.column("vec_id").to_numpy(), shard.column("copy").to_numpy()
    order = np.empty(len(ids), dtype=np.int64)
    order[np.lexsort((copies, ids))] = np.arange(len(ids))
    row_of = {key: row for row, key in enumerate(zip(ids.tolist(), copies.tolist()))}
    query_ids, query_copies = queries.column("vec_id").to_numpy(), queries.column("copy").to_numpy()
    own = np.array([row_of.get(key, -1) for key in zip(query_ids.tolist(), query_copies.tolist())], dtype=np.int64)
    candidates, found = Shard(vectors, order), []
    for at in range(0, len(wanted), QUERIES_AT_ONCE):
        query, row, scores = candidates.best_rows(wanted[at:at + QUERIES_AT_ONCE], own[at:at + QUERIES_AT_ONCE], k)
        found.append((query_ids[at + query], query_copies[at + query], ids[row], copies[row], scores.astype(np.int64)))
    return pa.Table.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def whole_numbers(embedding: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null, or holds a null or a non-finite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query row's ``k`` highest inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers; rows whose vector is
    null take no part).  Vectors of different lengths are searched apart, as no
    product is defined between them.  Rows that share a ``vec_id`` are rows of
    their own, also as queries; rows without one take no part.  Scores are exact as
    long as they stay below 2^62.
    """
    rows = vectors.filter("vector is not null and vec_id is not null and size(vector) > 0")
    copies = Window.partitionBy("vec_id").orderBy("vector")
    rows = written(rows.select("vec_id", "vector", F.size("vector").alias("length"), is_query.alias("is_query"),
                               F.row_number().over(copies).alias("copy")), "search-vectors")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-counts[0] // SHARD_ROWS) or 1, -(-counts[1] // BLOCK_QUERIES) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "copy"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", "copy", "vector", "length"]
    queries = rows.filter("is_query").select(*columns, deal(blocks).alias("block"), every(shards).alias("shard"))
    candidates = rows.select(*columns, deal(shards).alias("shard"), every(blocks).alias("block"))
    key = ["length", "block", "shard"]
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(lambda q, c: _search_shard(q, c, k), _FOUND)
    merged = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id", "copy")
    return found.withColumn("rank", F.row_number().over(merged)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.pmod("vec_id", F.lit(100)) == 0)
