"""Near-duplicate documents: a self-join on the Jaccard similarity of word shingles.

1. Equal texts are collapsed by a hash, so copies cost one row each from here on.
2. Every distinct text gets a MinHash signature of ``TREES`` bands, and texts that
   share a band are candidates.  All bands have the same number of hashes: the
   greatest, up to ``MAX_DEPTH``, at which two texts at the similarity threshold
   still meet in some band with probability ``TARGET_RECALL``.
3. Candidates that hang together are compared exactly, shingle set against
   shingle set, in pairs of blocks of bounded size; only link counts and a
   spanning forest of the links leave a task, never the pairs.
4. Texts joined by chains of verified links form a class.

Empty, blank and null texts are alike to nothing; each is its own class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.llm.components import connected_components
from scdflow.llm.rows import carried
from scdflow.llm.word_hashes import chunks, shingle_sets
from scdflow.llm.working_tables import written
from scdflow.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 32
MAX_DEPTH = 8
TARGET_RECALL = 0.9999
#: Most texts and characters that a block holds on average; a task compares two blocks.
BLOCK_TEXTS = 1500
BLOCK_CHARS = 4_000_000


def prefix_depth(threshold: float = THRESHOLD, trees: int = TREES, max_depth: int = MAX_DEPTH,
                 recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which texts of similarity ``threshold`` still meet with probability ``recall``."""
    depth = max_depth
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _text_key(text: Column, doc_id: Column) -> Column:
    """Equal for equal texts; blank texts have one for each document."""
    blank = F.coalesce(F.trim(text), F.lit("")) == ""
    return F.when(blank, F.xxhash64(F.lit("blank"), doc_id)).otherwise(F.xxhash64(text))


def _signatures(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """One row of ``trees`` prefix hashes for each non-empty shingle set."""
    rng = np.random.default_rng(7)
    turn = rng.integers(0, 1 << 32, trees * depth, dtype=np.uint32)
    factor = rng.integers(0, 1 << 32, trees * depth, dtype=np.uint32) | np.uint32(1)
    out = np.zeros((len(sets), trees), dtype=np.uint64)
    first = 0
    while first < len(sets):  # a few sets at a time, so that their hashes stay in the processor's cache
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= 16_384):
            size += len(sets[last])
            last += 1
        hashes = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[first:last - 1])])
        for p in range(trees * depth):
            least = np.minimum.reduceat((hashes ^ turn[p]) * factor[p], starts).astype(np.uint64)
            path = out[first:last, p // depth]
            path[:] = (path ^ least) * np.uint64(0x9E3779B97F4A7C15)
            path ^= path >> np.uint64(29)
        first = last
    return out + np.arange(trees, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)


def _prefixes(batches: Iterator[pa.RecordBatch], trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        texts = batch.column("text").to_pylist()
        for first, group in chunks(texts):
            sets = shingle_sets(group, SHINGLE_WORDS)
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                paths = _signatures([sets[i] for i in full], trees, depth).view(np.int64)
                offsets = np.arange(0, paths.size + 1, trees, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + np.array(full)]), pa.ListArray.from_arrays(offsets, pa.array(paths.ravel()))],
                    ["key", "prefixes"])


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its component."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    column = np.unique(column[often], return_inverse=True)[1]
    owner = owner[often]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


def _verify(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count each text's links to the other block (within it, if both are one) and name the first text it hangs together with."""
    rows = rows.drop_duplicates("key").sort_values("key").reset_index(drop=True)
    sets = [s for _, group in chunks(rows["text"].tolist()) for s in shingle_sets(group, SHINGLE_WORDS)]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    common = _shared(sets)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        block = rows["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    keys = rows["key"].to_numpy()
    return pd.DataFrame({"key": keys, "n_links": linked.sum(axis=1).astype(np.int64), "root": keys[_local_roots(linked)],
                         "complete": rows["n_blocks"] == 1})


def _candidates(keyed: DataFrame, trees: int, depth: int) -> DataFrame:
    """``(a, b)``: texts that share a prefix in some tree, each with the smallest text that shares it."""
    paths = written(keyed.select("key", "text").mapInArrow(
        lambda batches: _prefixes(batches, trees, depth), "key long, prefixes array<long>"), "signature-prefixes")
    entries = paths.select("key", F.explode("prefixes").alias("prefix"))
    shared = entries.groupBy("prefix").agg(F.min("key").alias("b"), F.max("key").alias("last")).filter("b != last")
    return entries.join(shared, "prefix").select(F.col("key").alias("a"), "b")


def _verified(keyed: DataFrame, texts: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """``(key, n_links, root, complete)`` from the exact comparison of all candidates, one row for each text and pair of blocks.

    ``complete`` says that the text was compared with all its candidates at once, so ``root`` names its class.
    """
    members = texts.join(connected_components(candidates).withColumnRenamed("node", "key"), "key")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_CHARS)).cast("int").alias("n_blocks"))
    members = members.join(blocks, "root").select(
        "key", "keeper", "root", "n_blocks", F.pmod(F.xxhash64("key"), F.col("n_blocks")).cast("int").alias("block"))
    rows = keyed.join(members, "key").filter(F.col("doc_id").eqNullSafe(F.col("keeper")))
    rows = rows.select("key", "text", "root", "block", "n_blocks", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    rows = rows.select("key", "text", "root", "block", "n_blocks", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return written(rows.groupBy("root", "low", "high").applyInPandas(
        lambda pdf: _verify(pdf, threshold), "key long, n_links long, root long, complete boolean"), "verified-links")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES,
                           max_depth: int = MAX_DEPTH, recall: float = TARGET_RECALL) -> DataFrame:
    """``(key, keeper, repeats, n_copies, class_id, n_links)``, one row for each distinct text of ``docs``.

    ``keeper`` is the smallest doc_id that has the text and ``repeats`` the number
    of its rows; ``class_id`` is the smallest keeper of the text's class and
    ``n_links`` the number of other distinct texts with a similarity of
    ``threshold`` or more.  An empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text", _text_key(F.col("text"), F.col("doc_id")).alias("key"))
    rows = keyed.groupBy("key", "doc_id").agg(F.count("*").alias("n"), F.max(F.length("text")).alias("size"))
    texts = written(rows.groupBy("key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n")).alias("first"), F.sum("n").alias("n_copies"),
        F.max("size").alias("size")).select(
        "key", F.col("first.doc_id").alias("keeper"), F.col("first.n").alias("repeats"), "n_copies", "size"), "distinct-texts")
    links = _verified(keyed, texts, _candidates(keyed, trees, prefix_depth(threshold, trees, max_depth, recall)), threshold)
    classes = connected_components(links.filter("not complete").select(F.col("key").alias("a"), F.col("root").alias("b")))
    classes = classes.unionByName(links.filter("complete").select(F.col("key").alias("node"), "root"))
    classes = classes.join(texts.select(F.col("key").alias("node"), "keeper"), "node")
    smallest = classes.groupBy("root").agg(F.min("keeper").alias("class_id"))
    linked = classes.join(smallest, "root").select(F.col("node").alias("key"), "class_id")
    counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    return texts.join(linked, "key", "left").join(counts, "key", "left").select(
        "key", "keeper", "repeats", "n_copies", F.coalesce("class_id", "keeper").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, class_id, n_links, n_copies)``, one row for each row of ``docs``."""
    classes = near_duplicate_classes(docs, threshold)
    keyed = docs.select("doc_id", _text_key(F.col("text"), F.col("doc_id")).alias("key"))
    return keyed.join(classes, "key").select("doc_id", "class_id", "n_links", "n_copies")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class, with the smallest doc_id; the columns of ``docs`` stay as they are."""
    classes = written(near_duplicate_classes(docs, threshold), "near-duplicate-classes")
    kept = classes.filter(F.col("keeper").eqNullSafe(F.col("class_id"))).select("key", "keeper", "repeats")
    rows = docs.select(carried(docs), _text_key(F.col("text"), F.col("doc_id")).alias("text_key"))

    def of(keepers: DataFrame) -> DataFrame:
        return rows.join(keepers, (F.col("text_key") == F.col("key")) & F.col("row.doc_id").eqNullSafe(F.col("keeper")))

    once = of(kept.filter("repeats = 1"))
    repeated = of(kept.filter("repeats > 1")).dropDuplicates(["text_key"])
    return once.unionByName(repeated).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and link count of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
