"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The first pass computes the mean and the second the centred covariance, so a large common offset
causes no loss of precision. Rows are pre-aggregated per partition and only the partial sums are
shuffled. The driver collects only the aggregates, and `spectrum` computes and verifies the leading
eigenpairs of the covariance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, when

from gradetrail.llm.arrays import to_list_array
from gradetrail.llm.spectrum import Spectrum
from gradetrail.llm.vectors import to_matrix, get_matrix_shape, is_finite

# Above this magnitude, a sum of squares could overflow a double.
_MAX_MAGNITUDE = 1e140


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on `count` rows. `axes` has a unit row per component, highest variance first."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    total_variance: float

    @property
    def variances(self) -> np.ndarray:
        return self.explained * self.total_variance


def _sum_over_batches(
    df: DataFrame, width: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors and sum the resulting 1-D arrays element-wise."""
    total = batch_fn(np.zeros((0, width)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(batch_fn(to_matrix(batch["embedding"], width)) for batch in batches)
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total[indices.to_numpy()] = values.to_numpy()
    return total


def compute_moments(embeddings: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the finite vectors."""
    finite_df = embeddings.select("embedding").filter(is_finite(below=_MAX_MAGNITUDE))
    count, width = get_matrix_shape(finite_df)
    if not width:
        return count, np.zeros(0), np.zeros((0, 0))
    approx_mean = (
        _sum_over_batches(finite_df, width, lambda vectors: vectors.sum(axis=0)) / count
    )

    def compute_centred_sums(vectors: np.ndarray) -> np.ndarray:
        centred = vectors - approx_mean
        return np.append(
            centred.sum(axis=0), (centred.T @ centred)[np.triu_indices(width)]
        )

    # The residual mean of the centred rows is the rounding error of the first-pass mean.
    residual, products = np.split(
        _sum_over_batches(finite_df, width, compute_centred_sums) / count, [width]
    )
    upper_indices = np.triu_indices(width)
    covariance = np.zeros((width, width))
    covariance[upper_indices] = covariance.T[upper_indices] = products
    return count, approx_mean + residual, covariance - np.outer(residual, residual)


def fit_whitening(embeddings: DataFrame, components: int) -> WhiteningModel:
    """Fit a whitening model with up to `components` components on the `embedding` column.

    Null vectors and vectors with a value that is null, non-finite or beyond 1e140 are excluded.
    Shorter vectors are zero-padded, duplicate rows each count, and other columns are ignored.
    Zero-variance directions cannot be scaled and are dropped, so empty or constant input yields no
    components. Components with equal variance get an arbitrary orthogonal basis.
    """
    count, mean, covariance = compute_moments(embeddings)
    total_variance = float(covariance.trace())
    if total_variance <= 0:
        return WhiteningModel(count, mean, np.zeros((0, len(mean))), np.zeros(0), 0.0)
    explained, axes = Spectrum(covariance / total_variance).leading(components)
    return WhiteningModel(count, mean, axes, explained, total_variance)


def whitened(model: WhiteningModel, col_name: str = "embedding") -> Column:
    """Whiten a vector column, returning null for vectors that would be excluded from fitting.

    Dimensions beyond the model's input dimension are ignored.
    """
    mean = model.mean
    projection = model.axes.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        values = (to_matrix(vectors.fill_null([]), len(mean)) - mean) @ projection
        list_array = to_list_array(values.ravel(), np.full(*values.shape))
        return pc.if_else(vectors.is_valid(), list_array, None)

    return project_udf(
        when(is_finite(col_name, _MAX_MAGNITUDE), F.slice(col_name, 1, len(mean)))
    )


def identity_error(embeddings: DataFrame) -> float:
    """Return the covariance's maximum absolute deviation from the identity, or 0 if it is empty."""
    _, _, covariance = compute_moments(embeddings)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
