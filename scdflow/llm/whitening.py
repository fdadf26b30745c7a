"""Whitening of quantized embeddings by eigenvectors refined in mixed precision.

Vectors hold whole numbers, so their sums and the products of their differences from
a whole-number centre are exact in double precision (up to 2^53), in whatever order
Spark adds them up: every run gives the same covariance, correctly rounded.

Its eigenvectors are first computed in single precision.  Each refinement then
corrects all of them with a few matrix products in extended precision, after Ogita
and Aishima, and squares their error.  Eigenvalues that lie too close together for
that are a cluster: their vectors span the right space and are told apart by a
small eigenproblem within it, followed by another refinement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.llm.working_tables import written

COMPONENTS = 32
MAX_REFINEMENTS = 12
#: Share of the greatest eigenvalue up to which one counts as zero: its component holds nothing but rounding.
NEGLIGIBLE = 1e-13
#: Eigenvalues form a cluster unless they lie further apart than so many times their error.
CLUSTER_GAP = 1000
#: Products between a cluster's vectors, against the matrix's greatest entry, that are left as they are.
SETTLED = 1e-17

_PARTIAL = "part int, total array<double>"


def matrix_of(lists: pa.Array) -> np.ndarray:
    """Vectors of one length, none of them null, as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _partial_sums(vectors: DataFrame, centre: np.ndarray | None) -> DataFrame:
    """Per task: the sum of its vectors, or the products of their differences from ``centre``, one row for each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = matrix_of(batch["vector"]).astype(np.float64)
                total += rows.sum(axis=0, keepdims=True) if centre is None else (rows - centre).T @ (rows - centre)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["part", "total"])

    return vectors.select("vector").mapInArrow(add, _PARTIAL)


def _added_up(partials: DataFrame) -> np.ndarray:
    """The sum of partial sums, as a matrix with a row for each part; its size depends on the vectors' length alone."""
    def add(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "total": [matrix_of(table["total"]).sum(axis=0)]})

    rows = partials.groupBy("part").applyInArrow(add, _PARTIAL).collect()
    return np.array([row.total for row in sorted(rows, key=lambda row: row.part)])


def exact_covariance(n: int, sums: np.ndarray, centre: np.ndarray, products: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) from products of differences from a whole-number ``centre``, rounded once."""
    off = [int(s) - n * int(c) for s, c in zip(sums, centre)]
    rows = [[(n * int(p) - a * b) / (n * n) for p, b in zip(row, off)] for row, a in zip(products, off)]
    return np.array(rows, dtype=np.float64)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns, to double precision.

    Of a vector's two directions the one whose largest entry is positive is taken.
    """
    scale = np.abs(matrix).max() or 1.0
    wide = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    unit = np.eye(len(matrix), dtype=np.longdouble)
    for _ in range(MAX_REFINEMENTS):
        slack = unit - vectors.T @ vectors
        seen = vectors.T @ wide @ vectors
        values = np.diag(seen) / (1 - np.diag(slack))
        gaps = values[None, :] - values[:, None]
        error = np.abs(seen - np.diag(values)).sum(axis=1).max() + np.abs(wide).sum(axis=1).max() * np.abs(slack).sum(axis=1).max()
        apart = np.abs(gaps) > CLUSTER_GAP * error
        step = np.where(apart, (seen + values * slack) / np.where(apart, gaps, 1), slack / 2)
        vectors = vectors + vectors @ step
        order, turned = np.argsort(values, kind="stable"), False
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > CLUSTER_GAP * error) + 1):
            inside = vectors[:, cluster].T @ wide @ vectors[:, cluster]
            spread = np.abs(inside - np.diag(np.diag(inside))).max()
            if spread > SETTLED:
                rest = inside - np.trace(inside) / len(cluster) * np.eye(len(cluster))
                vectors[:, cluster] = vectors[:, cluster] @ np.linalg.eigh((rest / np.abs(rest).max()).astype(np.float64))[1]
                turned = True
        if not turned and np.abs(step).max() < 1e-12:
            break
    for _ in range(2):  # vectors told apart within a cluster may still lean towards each other a little
        vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    values = (vectors * (wide @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    vectors *= np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))] < 0, -1, 1)
    return (values[order] * scale).astype(np.float64), vectors.astype(np.float64)


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int] | np.ndarray:
    """Exact squared distances between ``n`` times each row and ``sums``."""
    off = rows.astype(np.int64) * n - sums.astype(np.int64)
    if np.abs(off).max(initial=0) < 2**31 / np.sqrt(rows.shape[1]):
        return (off * off).sum(axis=1)
    return [sum(x * x for x in row) for row in off.tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the first principal components of all of them, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers).  Null and empty vectors
    and those of another length than most take no part.  One row for each vector and
    component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (squared distance from the mean, times ``n`` squared; fails beyond a
    long), ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (how far the whitened covariance is from the identity at most).  Components without
    variance are left out, so equal vectors and an empty table give no rows.
    """
    rows = written(vectors.where("size(vector) > 0").select("vec_id", "vector"), "whitening")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    empty = np.zeros((0, 0))
    n, sums, values, basis, explained, error = 0, empty, empty, empty, empty, 0.0
    if usual:
        n, rows = usual["count"], rows.where(F.size("vector") == usual["length"])
        sums = _added_up(_partial_sums(rows, None))[0]
        centre = np.rint(sums / n)
        covariance = exact_covariance(n, sums, centre, _added_up(_partial_sums(rows, centre)))
        values, basis = refined_eigenvectors(covariance)
        kept = min(components, int((values > NEGLIGIBLE * max(values[0], 0.0)).sum())) if values[0] > 0 else 0
        explained = values[:kept] / np.trace(covariance) if kept else empty
        basis = basis[:, :kept] / np.sqrt(values[:kept])
        error = float(np.abs(basis.T @ covariance @ basis - np.eye(kept)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(explained)
        for batch in batches:
            if batch.num_rows and kept:
                x = matrix_of(batch["vector"])
                whitened = ((x - centre) - (sums - n * centre) / n) @ basis
                each = np.repeat(np.arange(len(x)), kept)
                deviation = pa.array(_deviations(x, n, sums), pa.int64())
                columns = [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                           pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(whitened.ravel()),
                           pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
