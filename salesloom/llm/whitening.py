"""Whitening of embeddings by shifted Cholesky QR.

The centred rows A are orthogonalised in passes over all of them: each pass sums the Gram
matrix of A solved through the triangular factors so far, and its Cholesky factor joins them.
A small shift keeps the first factor defined however alike the columns are; the later passes
remove what it and rounding left. The factors' product is the R of A = QR, so its singular
vectors are the principal components, without ever squaring A's condition into the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesloom.llm.vectors import rows_of, summed, whole_vectors
from salesloom.sources.tables import new_work_dir

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
PASSES = 4
#: Components with less than this part of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column for each component, over the root of its variance
    explained: np.ndarray
    identity_error: float


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each entry's distance from the mean, exactly."""
    return n * x - sums


def _sums(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    total = np.zeros(size + 1, np.int64)
    for batch in batches:
        x = rows_of(batch.column("x"))
        total += np.append(x.sum(axis=0), len(x))
    return total


def _gram(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, factors: list[np.ndarray], last: np.ndarray | None = None) -> np.ndarray:
    """The Gram matrix of the centred rows after a solve through each factor, or times `last`."""
    size = len(sums) if last is None else last.shape[1]
    total = np.zeros((size, size))
    for batch in batches:
        rows = _deviations(rows_of(batch.column("x")), n, sums) / n
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        rows = rows if last is None else rows @ last
        total += rows.T @ rows
    return total


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor, with the least shift from `shift` on that lets it exist."""
    least = len(gram) * np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit(vectors: DataFrame) -> Whitening | None:
    """Whitening by the distinct vectors `x`; None if there are none or they are all equal."""
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    vectors.select("x").distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    one = rows.first()
    if one is None:
        return None
    size = len(one["x"])
    *sums, n = summed(rows, partial(_sums, size=size), (size + 1,), "long").tolist()
    sums, factors = np.array(sums), []
    for turn in range(PASSES):
        gram = summed(rows, partial(_gram, n=n, sums=sums, factors=factors), (size, size), "double")
        if not gram.any():
            return None
        factors.append(_factor(gram, 0.0 if turn else size * np.finfo(float).eps * np.trace(gram)))
    r = np.eye(size)
    for factor in factors:
        r = factor @ r
    _, spread, components = np.linalg.svd(r)
    variance = spread**2 / n
    kept = int((variance[:COMPONENTS] > LEAST_VARIANCE * variance[0]).sum())
    directions = components[:kept].T / np.sqrt(variance[:kept])
    white = summed(rows, partial(_gram, n=n, sums=sums, factors=[], last=directions), (kept, kept), "double") / n
    return Whitening(n, sums, directions, variance[:kept] / variance.sum(), float(np.abs(white - np.eye(kept)).max()))


def _squares(deviations: np.ndarray) -> pa.Array:
    """Each row's sum of squares, exactly; null where it exceeds 64 bits."""
    if int(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] < 2**63:
        return pa.array((deviations**2).sum(axis=1))
    exact = (deviations.astype(object)**2).sum(axis=1)
    return pa.array([s if s < 2**63 else None for s in exact], pa.int64())


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    count = model.directions.shape[1]
    for batch in batches:
        deviations = _deviations(rows_of(batch.column("x")), model.n, model.sums)
        rows = np.repeat(np.arange(len(deviations)), count)
        yield pa.RecordBatch.from_arrays([
            batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(deviations))), pa.array(np.full(len(rows), model.n)),
            _squares(deviations).take(pa.array(rows)), pa.array((deviations / model.n @ model.directions).ravel()),
            pa.array(np.tile(model.explained, len(deviations))), pa.array(np.full(len(rows), model.identity_error))],
            ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(embeddings: DataFrame) -> DataFrame:
    """Each vector's whitened coordinates, one row for each of the first COMPONENTS components.

    embeddings has vec_id and embedding; other columns are ignored. Entries are rounded down to
    1/SCALE first. Mean and covariance are those of the distinct vectors, so copies have no
    weight, but every row gets its coordinates. Rows without a usable vector are dropped (see
    whole_vectors). Components without variance are left out; an empty table or equal vectors
    alone give no rows. `explained` is a component's share of all variance, `deviation` n^2
    times a vector's squared distance from the mean, `identity_error` the largest difference
    between the whitened covariance and the identity.
    """
    vectors = whole_vectors(embeddings, SCALE, OFFSET)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(vectors)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    return vectors.select("vec_id", "x").mapInArrow(partial(_whiten, model=model), schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
