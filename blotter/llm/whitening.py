"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

Vectors are whole numbers, so sums over them are exact in any order.  The
centred rows form a tall matrix A = QR.  Each pass over the data multiplies
the rows, solved through the triangular factors found so far, with
themselves; the Cholesky factor of that small product is the next factor.
The first product is shifted, so that it factors however nearly dependent the
dimensions are, and the later passes take the shift's effect out again.
The product of the factors is R, whose singular values and right singular
vectors are those of A: they are found without squaring A's condition number,
as an eigenvalue routine on the covariance matrix would.

Only products of the size (dimensions x dimensions) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import materialise, table

#: Rows multiplied at once.
BLOCK_ROWS = 4096
#: Passes that look for further factors at most; dependent dimensions never become orthogonal.
PASSES = 5
#: The rows count as orthogonal when their product is this close to the identity.
ORTHOGONAL = 1e-13
#: Larger whole numbers are held at this limit, so that products with the number of rows fit in 64 bits.
LARGEST = 2**31
#: A component needs this share of the largest one's deviation to be more than rounding.
SMALLEST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Exact ``count`` and ``totals`` of the vectors; one row of ``axes`` and one variance for each component."""

    count: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.count * rows - self.totals) / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of each row; NaN for a component without variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(rows) @ self.axes.T / scale


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, steps: int = 64, offset: int = 0) -> DataFrame:
    """Columns id and vector: each entry c as the whole number floor(steps * c) + offset.

    Rows are left out whose vector is null, has a null or non-finite entry, or
    has another length than most vectors (of equally frequent lengths, the
    longest counts).  Entries beyond ``LARGEST`` steps are held there.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = lambda c: F.floor(F.greatest(F.least(c * steps, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + offset
    rows = (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & F.forall("vector", finite))
            .withColumn("vector", F.transform("vector", whole)))
    rows = materialise(rows, "whole-vectors")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, block.column("vector").flatten().to_numpy().reshape(len(block), -1)


def _summed(rows: DataFrame, size: int, kind: str, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``compute(block)``, an array of ``size`` numbers, over all blocks of rows; each task sends one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(block).ravel() for _, block in _blocks(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["at", "value"])

    found = rows.select("vector").mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    result = np.zeros(size, dtype=np.int64 if kind == "bigint" else np.float64)
    for row in found.collect():
        result[row["at"]] = row["value"]
    return result


def solve_through(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """X with X @ factor = rows, for an upper triangular factor."""
    solved = np.empty_like(rows)
    for k in range(rows.shape[1]):
        solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
    return solved


def _factor(product: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular Cholesky factor; with a shift above the product's rounding error when asked or needed."""
    size = len(product)
    shift = 11 * (BLOCK_ROWS * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(product)
    if not shifted:
        try:
            return np.linalg.cholesky(product).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(product + shift * np.eye(size)).T


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Whitening components of the whole-number vectors in column ``vector``, by falling variance.

    Dimensions that depend on others give components without variance.  The
    result is None when there is no row or no dimension.
    """
    first = rows.first()
    if first is None or not first["vector"]:
        return None
    size, count = len(first["vector"]), rows.count()
    totals = _summed(rows, size, "bigint", lambda block: block.sum(axis=0))
    plain = Whitening(count, totals, np.eye(size), np.ones(size), 0.0)
    factors: list[np.ndarray] = []

    def product(block: np.ndarray) -> np.ndarray:
        solved = plain.centred(block)
        for factor in factors:
            solved = solve_through(solved, factor)
        return solved.T @ solved

    composed = np.eye(size)
    for step in range(PASSES):
        gram = _summed(rows, size * size, "double", product).reshape(size, size)
        if step == 0 and not gram.any():  # all vectors are equal
            return Whitening(count, totals, np.eye(size)[:components], np.zeros(min(size, components)), 0.0)
        factor = _factor(gram, shifted=step == 0)
        composed = factor @ composed
        if np.abs(gram - np.eye(size)).max() <= ORTHOGONAL * size:
            break
        factors = [*factors, factor]
    _, deviations, axes = np.linalg.svd(composed)
    deviations = np.where(deviations > SMALLEST_SHARE * deviations[0], deviations, 0.0)
    variances = deviations**2 / count
    largest = np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    axes = axes * np.sign(largest)  # one of the two directions, the same in every run
    return Whitening(count, totals, axes[:components], variances[:components], float(variances.sum()))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest absolute entry."""
    used = np.flatnonzero(model.variances > 0)
    if not len(used):
        return 0.0

    def product(block: np.ndarray) -> np.ndarray:
        white = model.apply(block)[:, used]
        return white.T @ white

    covariance = _summed(rows, len(used)**2, "double", product).reshape(len(used), -1) / model.count
    return float(np.abs(covariance - np.eye(len(used))).max())


def whiten(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """Columns id, whitened (array of the components) and deviation for each row of whole-number vectors.

    ``deviation`` is the sum over dimensions of (count * x - total)^2: exact,
    and null where it does not fit in 64 bits.  A component without variance
    is null.
    """
    schema = f"id {rows.schema['id'].dataType.simpleString()}, whitened array<double>, deviation bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches):
            white = model.apply(block)
            apart = model.count * block - model.totals
            lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32),
                                             pa.array(white.ravel(), from_pandas=True))
            far = (apart.astype(float)**2).sum(axis=1) > 9.2e18
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array((apart**2).sum(axis=1), mask=far)],
                                             ["id", "whitened", "deviation"])

    return (rows if model else rows.limit(0)).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each, with the share of variance they explain."""
    rows = whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", offset=1_000_000)
    model = fit(rows)
    error = identity_error(rows, model) if model else 0.0
    shares = [float(v / model.total_variance) if model.total_variance else 0.0 for v in model.variances] if model else [0.0]
    return (whiten(rows, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).cast("int").alias("component"),
                    F.lit(model.count if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, shares)), F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
