"""Whitening of embeddings onto their leading principal directions.

The directions are eigenvectors of the covariance, found by Chebyshev-filtered subspace
iteration.  The covariance itself is never formed: each step of the polynomial recurrence
is one distributed pass that multiplies the centred vectors, and then their transpose, with
a narrow block of directions.  The polynomial stays small on the unwanted part of the
spectrum and grows fast above it, so a few steps leave a block that QR and a Rayleigh-Ritz
step turn into eigenvectors.  That is repeated until each one's residual certifies it.

A pass ships one narrow block per task and sums it on the cluster; only that sum, whose size
depends on the dimensions and not on the rows, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herbarium.llm.frames import with_source
from herbarium.session import materialize

TOLERANCE = 1e-13  # largest residual of a direction, relative to the largest eigenvalue
ROUNDING = 1e-10  # residuals that no longer fall are taken for rounding below this
LARGEST_DEGREE = 12
DYNAMIC_RANGE = 1e8  # how much more the filter may amplify the first direction than the last one wanted


def usable_vector(vector: Column) -> Column:
    """True for vectors with at least one entry and neither NULL nor non-finite entries."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def quantized(vector: Column, steps: int, offset: int) -> Column:
    """The entries in whole steps of 1/steps, rounded down, plus an offset."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * steps) + F.lit(offset).cast("long"))


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors."""

    n: int  # distinct vectors
    sums: list[int]  # their exact sums by dimension
    variance: float  # trace of the covariance
    eigenvalues: np.ndarray  # falling
    directions: np.ndarray  # one column for each eigenvalue
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _matrix(vectors: pa.ListArray, centre: np.ndarray) -> np.ndarray:
    """The integer vectors around a centre; its whole part is taken off exactly."""
    whole = np.floor(centre)
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(centre))
    return (rows - whole.astype(np.int64)).astype(np.float64) - (centre - whole)


def _summed(vectors: DataFrame, centre: np.ndarray, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of centred rows, as one distributed pass."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(_matrix(batch.column(0), centre))
        bounds = np.arange(0, total.size + 1, shape[1], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0], dtype=np.int32)), lists], names=["line", "entries"])

    parts = vectors.mapInArrow(add, "line int, entries array<double>")
    sums = F.array(*[F.sum(F.col("entries")[k]) for k in range(shape[1])])
    out = np.zeros(shape)
    for line, entries in parts.groupBy("line").agg(sums.alias("entries")).collect():
        out[line] = entries
    return out


def _smallest_eigenvalue(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A lower bound of the spectrum from a few Lanczos steps."""
    basis = np.zeros((size, 0))
    vector = np.random.default_rng(1).standard_normal((size, 1))
    images = np.zeros((size, 0))
    for _ in range(min(steps, size)):
        vector -= basis @ (basis.T @ vector)
        vector -= basis @ (basis.T @ vector)
        length = np.linalg.norm(vector)
        if length < 1e-8 * np.sqrt(size):
            break
        basis = np.hstack([basis, vector / length])
        images = np.hstack([images, times(basis[:, -1:])])
        vector = images[:, -1:].copy()
    values, inner = np.linalg.eigh(basis.T @ images)
    residual = np.linalg.norm(images @ inner[:, 0] - values[0] * (basis @ inner[:, 0]))
    return max(0.0, values[0] - residual)


def _leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their vectors, of the matrix that ``times`` multiplies with."""
    width = min(size, 2 * wanted)  # the further directions keep the last wanted ones apart from the rest
    low = _smallest_eigenvalue(times, size) if width < size else 0.0
    block = np.random.default_rng(2).standard_normal((size, width))
    before = np.inf
    while True:
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
        image = times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if residual <= TOLERANCE * top or (residual <= ROUNDING * top and residual > before / 2):
            return values[:wanted], block[:, :wanted]
        before = residual
        # Map the unwanted interval to [-1, 1], where Chebyshev polynomials stay small.
        high = max(values[-1], low + 1e-6 * top)
        middle, half = (high + low) / 2, (high - low) / 2
        growth = [np.arccosh(max(1.0, (v - middle) / half)) for v in (values[0], values[wanted - 1])]
        steepest = np.log(DYNAMIC_RANGE) / max(growth[0] - growth[1], 1e-9)
        degree = int(np.clip(steepest, 2, LARGEST_DEGREE))
        previous, block = block, (image - middle * block) / half
        for _ in range(degree - 1):
            previous, block = block, 2 * (times(block) - middle * block) / half - previous


def fit_whitening(vectors: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """Learn the leading directions from the distinct integer vectors of a column (no NULLs, one length).

    Repeated vectors count once.  Directions without variance are left out, so fewer than
    ``components`` can remain; without any vector the result is None.
    """
    distinct = materialize(vectors.select(F.col(vector).alias("x")).distinct())
    size = distinct.select(F.size("x")).first()
    if size is None:
        return None
    totals = distinct.select(F.posexplode("x").alias("line", "v")).groupBy("line").agg(F.sum("v"), F.count("v")).collect()
    sums = [total for _, total, _ in sorted(totals)]
    n = totals[0][2]
    size, centre = size[0], np.array([total // n + total % n / n for total in sums])

    def times(block: np.ndarray) -> np.ndarray:
        return _summed(distinct, centre, block.shape, lambda rows: rows.T @ (rows @ block)) / n

    variance = float(_summed(distinct, centre, (1, 1), lambda rows: np.array([[np.einsum("ij,ij", rows, rows)]]))[0, 0]) / n
    values, directions = np.zeros(0), np.zeros((size, 0))
    error = 0.0
    if variance > 0:
        values, directions = _leading_eigenvectors(times, size, min(components, size))
        real = values > values[0] * size * 1e-14
        values, directions = values[real], directions[:, real]
        scaled = directions / np.sqrt(values)

        def moments(rows: np.ndarray) -> np.ndarray:
            white = rows @ scaled
            return np.vstack([white.T @ white, white.sum(axis=0)])

        found = _summed(distinct, centre, (len(values) + 1, len(values)), moments) / n
        covariance = found[:-1] - np.outer(found[-1], found[-1])
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, variance, values, directions, error)


def whiten(vectors: DataFrame, fitted: Whitening, vector: str, out: str = "whitened") -> DataFrame:
    """The frame with one more column: each vector's coordinates along the directions, scaled to unit variance."""
    centre = np.array([total // fitted.n + total % fitted.n / fitted.n for total in fitted.sums])
    scaled = fitted.directions / np.sqrt(fitted.eigenvalues)
    rows, fields, source = with_source(vectors, vector, out)
    schema = T.StructType([*fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    names = schema.names

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = _matrix(batch.column(source), centre) @ scaled
            bounds = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([source]).columns, lists], names=names)

    return rows.mapInArrow(project, schema)
