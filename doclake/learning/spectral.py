"""Principal components of a tall sparse matrix, computed iteratively without shuffling its rows.

Each row has the array columns ``indices`` and ``values``. Only matrices with one row per input
column are broadcast or collected, so their size is independent of the input row count.
MLlib's PCA would instead build the full dense covariance matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Oversampling with extra basis vectors makes the requested components converge in fewer iterations.
N_OVERSAMPLES = 10


def compute_principal_components(
    df: DataFrame, n_columns: int, n_components: int, n_iter: int, seed: int = 0
) -> np.ndarray:
    """Return the top ``n_components`` principal components as the columns of a matrix.

    Rows are weighted by ``weight``. To centre a group, add its mean row weighted by minus its size.
    Uses subspace iteration on the off-diagonal covariances; see Halko et al., "Finding Structure
    with Randomness" (2011).
    """
    product = np.random.default_rng(seed).normal(
        size=(n_columns, n_components + N_OVERSAMPLES)
    )
    for _ in range(n_iter):
        basis, _ = np.linalg.qr(product)
        product = _multiply_co_occurrence(df, basis)
    _, eigenvectors = np.linalg.eigh(basis.T @ product)
    return basis @ eigenvectors[:, -n_components:]


def project_onto_components(spark: SparkSession, components: np.ndarray) -> Column:
    """Return an array column with each row's projection onto ``components``."""
    components_bc = spark.sparkContext.broadcast(components)

    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        row, column, value = _to_coo_entries(indices, values)
        projections = [
            np.bincount(row, value * axis[column], len(indices))
            for axis in components_bc.value.T
        ]
        return pa.array(list(np.array(projections, float).T), pa.list_(pa.float64()))

    return F.arrow_udf(project, "array<double>")("indices", "values")


def _multiply_co_occurrence(df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the weighted Gram matrix of ``df``, with its diagonal zeroed, by ``basis``."""
    basis_bc = df.sparkSession.sparkContext.broadcast(basis)
    axis_cols = [f"axis_{n}" for n in range(basis.shape[1])]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = np.ascontiguousarray(basis_bc.value.T)
        sums = np.zeros_like(axes)
        for batch in batches:
            row, column, value = _to_coo_entries(batch["indices"], batch["values"])
            weighted = value * batch["weight"].to_numpy()[row]
            for axis, total in zip(axes, sums):
                terms = value * axis[column]
                total += np.bincount(
                    column, weighted * (np.bincount(row, terms)[row] - terms), len(axis)
                )
        (nonzero_indices,) = np.nonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums[:, nonzero_indices]], ["column", *axis_cols]
        )

    schema = ", ".join(["column bigint", *(f"{name} double" for name in axis_cols)])
    partial_sums = df.select("indices", "values", "weight").mapInArrow(multiply, schema)
    nonzero_indices, *sums = (
        partial_sums.groupBy("column").sum(*axis_cols).toArrow().columns
    )
    basis_bc.unpersist()
    product = np.zeros_like(basis)
    product[nonzero_indices.to_numpy()] = np.column_stack(sums)
    return product


def _to_coo_entries(indices: pa.Array, values: pa.Array) -> list[np.ndarray]:
    """Convert a batch of sparse rows to COO format: row indices, column indices and values."""
    arrays = indices.value_parent_indices(), indices.flatten(), values.flatten()
    return [array.to_numpy() for array in arrays]
