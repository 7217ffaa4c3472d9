"""PCA whitening: rotate and scale embeddings so that their components are uncorrelated and have unit variance.

Spark sums the vectors in one pass and the outer products of the centred vectors in a second. Only a single d x d
matrix is collected to the driver, where ``eigen`` decomposes it in mixed precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm.eigen import eigenpairs

# The covariance matrix takes 128 MB at this many dimensions.
MAX_DIMENSIONS = 4096


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def _as_doubles(vector: Column | str, n_dimensions: int) -> Column:
    """Cast the vector to an array of doubles, or return null if its size is not ``n_dimensions``."""
    return when(
        array_size(vector) == n_dimensions, coalesce(vector).cast("array<double>")
    )


def _stack_finite_vectors(
    vectors: pa.ListArray, n_dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stack the finite vectors from ``_as_doubles`` as matrix rows, and return them with a mask of their positions."""
    mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(mask.sum(), n_dimensions)
    )
    finite = np.isfinite(matrix).all(axis=1)
    mask[mask] = finite
    return matrix[finite], mask


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension ``sums`` and population ``covariance`` of a set of vectors.

    Sums are exact for integer vectors.
    """

    n_vectors: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.n_vectors for total in self.sums])

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Moments:
        """Compute the moments of a column's finite vectors of the most common size. Ties go to the larger size."""
        n_vectors, sums = _count_and_sum_vectors(df.select(col(column).alias("vector")))
        size = len(sums)
        if size > MAX_DIMENSIONS:
            raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} dimensions.")
        mean = np.array([total / n_vectors for total in sums])

        def compute_scatter_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = np.zeros((size, size))
            for batch in batches:
                centred = _stack_finite_vectors(batch[0], size)[0] - mean
                products += centred.T @ centred
            flat_indices = np.flatnonzero(np.triu(products))
            yield pa.record_batch(
                {"cell": flat_indices, "product": products.flat[flat_indices]}
            )

        products = df.select(_as_doubles(column, size)).mapInArrow(
            compute_scatter_matrix, "cell bigint, product double"
        )
        summed = (
            products.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
        )
        upper = np.zeros((size, size))
        upper.flat[summed["cell"].to_numpy()] = summed["product"].to_numpy() / n_vectors
        return cls(n_vectors, sums, upper + np.triu(upper, 1).T)


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, list[int] | list[float]]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    elements = vectors.filter(is_finite("vector")).selectExpr(
        "size(vector) AS size", "posexplode(vector) AS (place, x)"
    )
    totals = elements.groupBy("size", "place").agg(
        count("*").alias("n_vectors"),
        F.sum(col("x").cast("decimal(28)" if is_integral else "double")).alias("total"),
    )
    most_common = totals.orderBy(desc("n_vectors"), desc("size"), "place").take(
        MAX_DIMENSIONS + 1
    )
    sums = [
        int(row.total) if is_integral else row.total
        for row in most_common
        if row.size == most_common[0].size
    ]
    return most_common[0].n_vectors if most_common else 0, sums


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening transform: the ``moments``, unit eigenvectors (columns of ``axes``) and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def whiten(self, vector: Column | str) -> Column:
        """Return the whitened vector as an array of doubles, or null unless it is finite and of the fitted size."""
        mean = self.moments.mean
        projection = self.axes / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            matrix, mask = _stack_finite_vectors(vectors, len(mean))
            offsets = pa.array(
                np.r_[0, np.cumsum(mask)] * projection.shape[1], pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, ((matrix - mean) @ projection).ravel(), mask=pa.array(~mask)
            )

        # The UDF is deterministic; the flag only stops the optimizer from re-evaluating it for every reference.
        return arrow_udf(project, "array<double>").asNondeterministic()(
            _as_doubles(vector, len(mean))
        )


def fit_whitener(
    df: DataFrame, column: str, n_components: int | None = None
) -> Whitener:
    """Fit a whitener on all valid vectors in an array column, keeping the top ``n_components`` (default: all).

    Vectors are ignored if they are null or empty, contain a null or non-finite value, or are not of the most common
    size. Duplicate rows are all counted, and other columns are ignored. Zero-variance directions cannot be scaled to
    unit variance and are dropped, so there may be fewer components; an empty table or a single distinct vector gives
    none. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    moments = Moments.of(df, column)
    if not moments.covariance.any():
        return Whitener(moments, np.empty(0), np.empty((len(moments.sums), 0)))
    variances, axes = eigenpairs(moments.covariance)
    # Drop variances small enough to be rounding error from the eigendecomposition or the mean.
    tolerance = len(variances) * np.finfo(np.float64).eps
    is_above_noise = (
        variances
        > 16 * tolerance * variances[0]
        + (tolerance * np.linalg.norm(moments.mean)) ** 2
    )
    return Whitener(
        moments,
        variances[is_above_noise][:n_components],
        axes[:, is_above_noise][:, :n_components],
    )


def identity_error(df: DataFrame, column: str) -> float:
    """Return the maximum absolute difference between a column's covariance and the identity, to validate whitening."""
    covariance = Moments.of(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
