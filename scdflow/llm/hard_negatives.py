"""Hard negatives: rows of other labels that score nearly as high as an anchor's own positives.

Candidates are ordered by label and along a Hilbert curve, and stored as Parquet
blocks of similar rows.  A zone map keeps each block's labels and the least and
greatest value of every dimension.  From these, interval arithmetic tells between
which scores all rows of a block must lie for an anchor, and so which blocks can hold
rows within the windows of scores that the anchor looks for; only those are read.

Anchors are searched in chunks, and neighbouring blocks form shards: the rows that a
chunk needs of one shard are one group of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdflow.llm.whitening import matrix_of
from scdflow.llm.working_tables import written

POSITIVES = 5
NEGATIVES = 5
#: Rows of a block and blocks of a shard, as powers of two.
BLOCK_BITS = 8
SHARD_BITS = 7
#: Anchors of a chunk and zones that are compared with it at a time, on average.
CHUNK_ANCHORS = 2000
PLAN_ZONES = 50_000
#: Dimensions that the Hilbert curve runs through, and bits of each.
AXES = 8
AXIS_BITS = 7

_ANCHOR = "row long, chunk int, length int, label long, vector array<double>, lows array<double>, highs array<double>"


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates below ``2**bits`` (one row each)."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of ever smaller cubes
        half = 1 << bit
        for axis in range(len(x)):
            upper = (x[axis] & half) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & (half - 1))
            x[0] ^= np.where(upper, half - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's place on the curve, by its first dimensions relative to its own size."""
    for batch in batches:
        places = np.zeros(batch.num_rows, np.int64)
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            x = matrix_of(batch["vector"].take(pa.array(rows)))
            size = np.maximum(np.sqrt((x * x).mean(axis=1, keepdims=True)), 1e-300)
            cells = np.clip((x[:, :AXES] / size + 3) / 6, 0, 1) * ((1 << AXIS_BITS) - 1)
            places[rows] = hilbert_place(cells, AXIS_BITS)
        yield batch.append_column("place", pa.array(places))


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The range of labels and values of each block; one that two batches share gets two zones."""
    for batch in batches:
        keys = np.stack([batch["block"].to_numpy(), batch["length"].to_numpy()], axis=1)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            part = batch.slice(start, end - start)
            x, labels = matrix_of(part["vector"]), part["label"].to_numpy()
            yield pa.RecordBatch.from_pylist([{
                "block": keys[start, 0], "length": keys[start, 1], "first_label": labels.min(), "last_label": labels.max(),
                "least": x.min(axis=0), "greatest": x.max(axis=0)}], pa.schema([
                    ("block", pa.int64()), ("length", pa.int32()), ("first_label", pa.int64()), ("last_label", pa.int64()),
                    ("least", pa.list_(pa.float64())), ("greatest", pa.list_(pa.float64()))]))


def score_bounds(anchors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which inner products every row of each zone lies, for each anchor."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ least.T + down @ greatest.T, up @ greatest.T + down @ least.T


def _windows(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's row number in ``table`` with the limits of its windows."""
    for at, (lows, highs) in enumerate(zip(table["lows"].to_pylist(), table["highs"].to_pylist())):
        yield at, np.array(lows), np.array(highs)


def _plan(anchors: pa.Table, zones: pa.Table, same_label: bool) -> pa.Table:
    """For each anchor and shard the blocks that may hold rows within the anchor's windows."""
    rows, shards, blocks = [], [], []
    if anchors.num_rows and zones.num_rows:
        zones = zones.sort_by("block")
        lower, upper = score_bounds(matrix_of(anchors["vector"]), matrix_of(zones["least"]), matrix_of(zones["greatest"]))
        first, last, block, shard = (zones[c].to_numpy() for c in ("first_label", "last_label", "block", "shard"))
        labels = anchors["label"].to_numpy()
        for at, lows, highs in _windows(anchors):
            fits = (first <= labels[at]) & (labels[at] <= last) if same_label else (first != labels[at]) | (last != labels[at])
            within = (upper[at][:, None] >= lows) & (lower[at][:, None] <= highs)
            needed = np.flatnonzero(fits & within.any(axis=1))
            for part in np.split(needed, np.flatnonzero(np.diff(shard[needed])) + 1) if len(needed) else []:
                rows.append(at)
                shards.append(shard[part[0]])
                blocks.append(np.unique(block[part]).tolist())
    plan = anchors.select(["row", "chunk", "length", "label", "vector", "lows", "highs"]).take(pa.array(rows, pa.int64()))
    numbers = pa.list_(pa.float64())
    plan = plan.cast(pa.schema([f.with_type(numbers) if pa.types.is_list(f.type) else f for f in plan.schema]))
    return plan.append_column("shard", pa.array(shards, pa.int64())).append_column("blocks", pa.array(blocks, pa.list_(pa.int64())))


def _search(anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of a shard within each window of each anchor, ties to the smaller id."""
    found: list[list[np.ndarray]] = [[np.empty(0)] for _ in range(5)]
    if anchors.num_rows and candidates.num_rows:
        candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        ids, own, labels = (candidates[c].to_numpy() for c in ("vec_id", "row", "label"))
        vectors, wanted = matrix_of(candidates["vector"]), matrix_of(anchors["vector"])
        anchor_rows, anchor_labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        for at, lows, highs in _windows(anchors):
            scores = vectors @ wanted[at]
            fits = ((labels == anchor_labels[at]) == same_label) & (own != anchor_rows[at])
            for window, (low, high) in enumerate(zip(lows, highs)):
                rows = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                if len(rows) > k:
                    rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
                rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
                for column, values in zip(found, (np.full(len(rows), anchor_rows[at]), np.full(len(rows), window), ids[rows], own[rows], scores[rows])):
                    column.append(values)
    names = {"row": pa.int64(), "window": pa.int32(), "vec_id": pa.int64(), "found": pa.int64(), "score": pa.int64()}
    return pa.table({name: pa.array(np.concatenate(column).astype(np.int64), kind) for column, (name, kind) in zip(found, names.items())})


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _best_in_windows(anchors: DataFrame, chunks: int, blocks: DataFrame, zones: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(row, window, vec_id, found, score, rank)``: the ``k`` best rows within each window of each anchor.

    ``anchors`` are dealt over ``chunks`` and have the limits of their windows in ``lows`` and ``highs``.
    """
    parts = -(-zones.count() // PLAN_ZONES) or 1
    dealt = zones.withColumn("shard", F.shiftright("block", SHARD_BITS)).withColumn("chunk", _every(chunks))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("shard"), F.lit(parts)).cast("int"))
    asked = anchors.withColumn("part", _every(parts))
    key = ["length", "chunk", "part"]
    plan = written(asked.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(
        lambda a, z: _plan(a, z, same_label), f"{_ANCHOR}, shard long, blocks array<long>"), "negatives-plan")
    needed = plan.select("length", "chunk", "shard", F.explode("blocks")).distinct().toDF("length", "chunk", "shard", "block")
    read = needed.join(blocks, ["length", "block"])
    key = ["length", "chunk", "shard"]
    found = plan.groupBy(*key).cogroup(read.groupBy(*key)).applyInArrow(
        lambda a, c: _search(a, c, same_label, k), "row long, window int, vec_id long, found long, score long")
    best = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id", "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, least_percent: int = 80, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels that come close to the positive.

    ``vectors`` has ``vec_id``, ``label`` (whole number) and ``vector`` (whole numbers,
    with inner products below 2^53).  Rows in which one of them is null and empty
    vectors take no part; vectors of different lengths have no product.  Positives are
    the anchor's ``positives`` best rows of its own label.  A negative scores at least
    ``least_percent`` of the positive and not more than it.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``;
    ties go to the smaller id, and rows that repeat an id are rows of their own.
    """
    usable = vectors.where("vec_id is not null and label is not null and size(vector) > 0").select(
        "vec_id", F.col("label").cast("long").alias("label"), F.size("vector").alias("length"),
        F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    schema = "vec_id long, label long, length int, vector array<double>, is_anchor boolean, place long"
    order = ["length", "label", "place", "vec_id"]
    blocks = usable.mapInArrow(_with_places, schema).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = blocks.withColumn("row", F.monotonically_increasing_id()).withColumn("block", F.shiftright("row", BLOCK_BITS))
    blocks = written(blocks.drop("place"), "negatives-blocks")
    zones = written(blocks.select("block", "length", "label", "vector").mapInArrow(
        _zones, "block long, length int, first_label long, last_label long, least array<double>, greatest array<double>"), "negatives-zones")

    chunks = -(-blocks.where("is_anchor").count() // CHUNK_ANCHORS) or 1
    chunk = F.pmod(F.xxhash64("row"), F.lit(chunks)).cast("int").alias("chunk")
    anchors = blocks.where("is_anchor").select("row", chunk, "length", "label", "vector", F.col("vec_id").alias("anchor_id"))
    columns = ["row", "chunk", "length", "label", "vector", "lows", "highs"]
    anywhere = {"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))}
    candidates = blocks.drop("is_anchor")
    found = _best_in_windows(anchors.withColumns(anywhere).select(*columns), chunks, candidates, zones, True, positives)
    own = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("own"))
    own = written(anchors.join(own, "row"), "negatives-positives")

    # A score is at least p percent of the positive's when 100 times it reaches p times the positive's; both are whole numbers.
    low = F.transform("own.score", lambda s: F.ceil(s * least_percent / F.lit(100.0)).cast("double"))
    windows = own.withColumns({"lows": low, "highs": F.col("own.score").cast("array<double>")})
    near = _best_in_windows(windows.select(*columns), chunks, candidates, zones, False, negatives)
    positive = F.get("own", F.col("window"))
    return near.join(own.select("row", "anchor_id", "own"), "row").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
