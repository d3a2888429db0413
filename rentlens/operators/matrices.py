"""Conversion between array columns and NumPy matrices inside tasks, and distributed sums over their rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length, non-null lists to a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if lists.null_count or np.ptp(np.diff(lists.offsets)):
        raise ValueError("Vectors must be non-null and equally long.")
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(lists), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, pa.array(matrix.ravel())
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rowwise_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` row by row, so that rounding does not depend on a row's position in the batch."""
    return np.matmul(rows[:, None, :], matrix)[:, 0, :]


def apply_to_non_null(
    column: pa.Array, compute: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> pa.Array:
    """Apply `compute` to the non-null values of a column, preserving the positions of nulls."""
    is_valid = column.is_valid().to_numpy(zero_copy_only=False)
    if not is_valid.any():
        return pa.nulls(len(column), return_type)
    return compute(column.drop_null()).take(
        pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    )


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray | int]
) -> DataFrame:
    """Sum `batch_fn` element-wise over all batches, returning the `position` and `total` of each element.

    Each task sums its own batches, and Spark aggregates the partial sums by position, so no single task or
    process has to receive every partition's full result.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"part": to_list_array(total.reshape(1, -1))})

    partial_sums_df = df.mapInArrow(sum_partition, "part array<double>").select(
        posexplode("part").alias("position", "part")
    )
    return partial_sums_df.groupBy("position").agg(F.sum("part").alias("total"))


def collect_sum(totals_df: DataFrame) -> np.ndarray:
    """Collect the output of `sum_over_batches` as a flat array, which is the size of a single batch's result."""
    return totals_df.toArrow().sort_by("position")["total"].to_numpy()


@dataclass(frozen=True)
class Moments:
    """The count, mean and raw second moment (mean outer product) of a set of vectors."""

    count: int
    mean: np.ndarray
    second: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.second - np.outer(self.mean, self.mean)

    @property
    def varies(self) -> bool:
        """Whether the total variance exceeds floating-point rounding error."""
        return np.trace(self.covariance) > 1e-12 * np.trace(self.second)


def compute_moments(df: DataFrame, column: str, normalize: bool = False) -> Moments:
    """Compute the moments of a column's non-null vectors in one pass, optionally L2-normalizing them first."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray | int:
        # Drop nulls here, because a Spark filter would recompute a derived column such as a text embedding.
        if not len(non_null := batch[column].drop_null()):
            return 0
        vectors = to_matrix(non_null)
        augmented = np.column_stack(
            [np.ones(len(vectors)), normalize_rows(vectors) if normalize else vectors]
        )
        return augmented.T @ augmented

    flat_gram = collect_sum(sum_over_batches(df.select(column), compute_gram_matrix))
    if not flat_gram.size:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    gram = flat_gram.reshape(-1, round(np.sqrt(flat_gram.size)))
    return Moments(int(gram[0, 0]), gram[0, 1:] / gram[0, 0], gram[1:, 1:] / gram[0, 0])


def explained_variance_ratios(moments: Moments) -> np.ndarray:
    """Return the variance ratio along each right singular vector of the uncentred rows, by descending singular value."""
    components = np.linalg.eigh(moments.second).eigenvectors[:, ::-1]
    variances = np.einsum("ij,ij->j", components, moments.covariance @ components)
    return np.maximum(variances, 0) / np.trace(moments.covariance)
