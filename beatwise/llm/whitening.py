"""Whitening of embeddings: uncorrelated components of variance one.

Executors add up the centred covariance.  Its eigenvectors are found in single precision, which is
fast for wide embeddings, and then corrected by Ogita-Aishima iterations: a few matrix products in
double precision that double the number of right digits each time.  Close eigenvalues
leave the vectors between them open; those are settled by solving the covariance again within
the small subspace of each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.block_search import matrix
from beatwise.llm.staging import staged, table

#: An entry c counts as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Corrections at most; each doubles the right digits, so four suffice from single precision.
PASSES = 10


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of neighbouring eigenvalues that are closer than ``gap``, group by group."""
    order = np.argsort(values)[::-1]
    return np.split(order, np.flatnonzero(-np.diff(values[order]) > gap) + 1)


def refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One Ogita-Aishima correction of the eigenvectors ``x`` of ``a``: values, vectors, size of the step."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    open_ = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > open_
    step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
    return values, x + x @ step, float(np.abs(step).max())


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision."""
    size = np.abs(a).max() if a.size else 0.0
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(PASSES):
        values, x, step = refine(a, x)
        x = np.linalg.qr(x)[0]
        for group in clusters(values, 1e-4 * np.abs(values).max()):
            if len(group) > 1:
                # Shifted to the cluster, small differences between its eigenvalues keep their digits.
                shift = values[group].mean()
                x[:, group] = x[:, group] @ np.linalg.eigh(x[:, group].T @ (a @ x[:, group] - shift * x[:, group]))[1]
        if step < 1e-14:
            break
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _sums(rows: DataFrame, add, width: int, kind: str) -> np.ndarray:
    """Sum over all rows of what ``add`` makes of a batch's matrix; one row per task goes on."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = add(matrix(batch.column("x"), width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "part"])

    parts = rows.select("x").mapInArrow(partial, f"at long, part {kind}").groupBy("at").agg(F.sum("part")).collect()
    return np.array([value for _, value in sorted(parts)])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every vector, one row each.

    Vectors that are null or hold null or non-finite entries are left out; shorter vectors are filled
    up with zeros.  Repeated rows count and are returned as often as they occur.  A component without
    variance has null in ``whitened``.  ``identity_error`` is how far the covariance of the whitened
    vectors is from the identity.  An empty table gives no rows.
    """
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    rows = staged(vectors.where(usable).select("vec_id", whole.alias("x")), "whole-vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    fields = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n or not width:
        return vectors.sparkSession.createDataFrame([], fields)
    sums = _sums(rows, lambda x: x.sum(0), width, "long")

    def centred(x: np.ndarray) -> np.ndarray:
        """x - S / n; the numerator is exact."""
        return (n * x - sums) / n

    covariance = _sums(rows, lambda x: centred(x).T @ centred(x), width, "double").reshape(width, width) / n
    values, axes = eigen((covariance + covariance.T) / 2)
    trace, count = float(np.trace(covariance)), min(components, width)
    varied = values[:count] > 1e-13 * trace
    project = axes[:, :count] / np.sqrt(np.where(varied, values[:count], np.inf))

    def again(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ project
        return np.vstack([y.T @ y, y.sum(0)])

    moments = _sums(rows, again, width, "double").reshape(count + 1, count) / n
    spread = moments[:count] - np.outer(moments[count], moments[count]) - np.diag(varied.astype(float))
    error = float(np.abs(spread).max())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            y = centred(x) @ project
            away = ((n * x - sums) ** 2).sum(1)
            size = len(x) * count
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, n)),
                    pa.array(np.repeat(away, count)),
                    pa.array(y.ravel(), mask=np.tile(~varied, len(x))),
                    pa.array(np.tile(values[:count] / trace if trace else np.zeros(count), len(x))),
                    pa.array(np.full(size, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(score, fields)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of all embeddings of ``folder``."""
    return whiten(table(spark, folder, "embeddings"))
