"""PCA whitening: centre embeddings, project them onto their top principal components, and scale to unit variance.

The model is fitted on deduplicated vectors, so that duplicates do not bias the components. Duplicates are combined
map-side before the deduplication shuffle. A first pass sums the vectors and a second sums their centred products, so a
large offset causes no loss of precision. Each task emits one partial sum per matrix cell, and the driver collects only
the covariance matrix, whose size depends on the vector dimension. The components are computed on the driver
(`spectral`) and broadcast, so rows are whitened without a shuffle.

Edge cases: a vector is excluded if it is null or empty, contains a null or non-finite element, or does not have the
most common length (ties go to the shorter length). IDs are ignored, and duplicate rows each get a result. A direction
with zero variance cannot be whitened, so there are fewer components if the vectors span fewer dimensions, and none for
a single vector. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Other columns pass
through, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, forall, posexplode, size
from pyspark.sql.types import IntegralType

from acuity.errors import DataError
from acuity.llm.arrays import Batches, to_numpy_columns, slice_batches, ragged_to_lists
from acuity.llm.spectral import EPSILON, leading_eigenpairs
from acuity.llm.storage import TableStore
from acuity.settings import require_positive

# Above this dimension, the covariance matrix would take more than 128 MB on the driver and in every task.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A fitted PCA whitening transform.

    `fitted` holds the `n` distinct vectors, and `sums` their per-dimension sums, which are exact for integers.
    `components` has one column per entry of `variances`, in descending order of variance. `total_variance` is the
    variance summed over all dimensions.
    """

    fitted: DataFrame
    n: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Return the rows with valid vectors, adding the whitened vectors as `output_col`."""
        dim = len(self.sums)
        mean = _mean(self.sums, self.n)
        projection_bc = df.sparkSession.sparkContext.broadcast(
            self.components / np.sqrt(self.variances)
        )

        def whiten(vectors: pa.Array) -> pa.Array:
            # Unlike matmul, einsum sums in an order that does not depend on the other rows in the batch.
            whitened = np.einsum(
                "ij,jk->ik", _matrix(vectors, dim) - mean, projection_bc.value
            )
            return ragged_to_lists(
                whitened.ravel(), np.arange(len(vectors) + 1) * whitened.shape[1]
            )

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter on its output.
        whiten_udf = arrow_udf(whiten, "array<double>").asNondeterministic()
        return df.where(_is_finite(input_col) & (size(input_col) == dim)).withColumn(
            output_col, whiten_udf(input_col)
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened training covariance and the identity matrix."""
        if not (k := len(self.variances)):
            return 0.0
        whitened_df = self.apply(self.fitted, "vector", "vector")
        mean = (
            _sum_over_batches(whitened_df, k, lambda vectors: vectors.sum(axis=0))
            / self.n
        )
        return float(np.abs(_covariance(whitened_df, mean, self.n) - np.eye(k)).max())


def fit_whitening(
    df: DataFrame, n_components: int, input_col: str = "embedding"
) -> WhiteningModel:
    """Fit up to `n_components` principal components on the distinct vectors in `input_col`."""
    require_positive(n_components=n_components)
    vectors_df = df.select(col(input_col).alias("vector")).where(_is_finite("vector"))
    counts_df = TableStore.lasting(df.sparkSession, "whitening").put(
        "vectors", vectors_df.groupBy("vector").count()
    )
    dims_df = counts_df.groupBy(size("vector").alias("width")).agg(
        count("*"), F.sum("count").alias("n_rows")
    )
    dim, n, _ = dims_df.orderBy(desc("n_rows"), "width").first() or (0, 0, 0)
    if dim > MAX_DIMENSIONS:
        raise DataError(
            f"vectors of {dim} dimensions are too wide to whiten; the most is {MAX_DIMENSIONS}"
        )

    distinct_df = counts_df.where(size("vector") == dim).select("vector")
    sums = _exact_sums(distinct_df)
    covariance = _covariance(distinct_df, _mean(sums, n), n)
    if not np.isfinite(covariance).all():
        raise DataError(
            "the vectors are too large for their covariance to be held in double precision"
        )
    variances, components = leading_eigenpairs(covariance, n_components)
    has_variance = variances > 100 * dim * EPSILON * variances.max(initial=0)
    return WhiteningModel(
        distinct_df,
        n,
        sums,
        components[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def _is_finite(column: str) -> Column:
    # A null element makes the predicate null, and NaN fails it because Spark orders NaN above infinity.
    return (size(column) > 0) & forall(
        column, lambda x: F.abs(x.cast("double")) < float("inf")
    )


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), dim)
    )


def _mean(sums: list[int] | list[float], n: int) -> np.ndarray:
    return np.array([total / n for total in sums])


def _exact_sums(vectors_df: DataFrame) -> list[int] | list[float]:
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    sum_expr = F.sum(col("col").cast("decimal(20)" if is_integral else "double"))
    totals = (
        vectors_df.select(posexplode("vector")).groupBy("pos").agg(sum_expr).collect()
    )
    return [int(total) if is_integral else total for _, total in sorted(totals)]


def _covariance(vectors_df: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    dim = len(mean)

    def compute_upper_scatter(batch: np.ndarray) -> np.ndarray:
        centred = batch - mean
        return (centred.T @ centred)[np.triu_indices(dim)]

    upper = np.zeros((dim, dim))
    upper[np.triu_indices(dim)] = (
        _sum_over_batches(vectors_df, dim, compute_upper_scatter) / n
    )
    return upper + np.triu(upper, 1).T


def _sum_over_batches(
    vectors_df: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors as a matrix, and sum the results element-wise."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            batch_fn(_matrix(batch["vector"], dim))
            for batch in slice_batches(batches, "vector")
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(len(total), dtype=np.int32), "total": total}
            )

    totals_df = (
        vectors_df.mapInArrow(sum_partition, "cell int, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    return to_numpy_columns(totals_df.toArrow().sort_by("cell"), "total")[0]
