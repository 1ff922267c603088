"""Statistical factor model of daily returns across all symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, sort_array

from quotelake.analytics.closes import return_vectors
from quotelake.operators.tiles import to_dense_matrix
from quotelake.scratch import materialize

_SCHEMA = "factor_no int, trade_date date, weight double"
# Convergence threshold for the eigenvector residual norm, relative to the sum of the factors' eigenvalues.
_TOLERANCE = 1e-3


def compute_return_factors(
    history: DataFrame, num_factors: int = 3, width: int = 384, seed: int = 0
) -> DataFrame:
    """Compute the top right singular vectors of the return matrix as orthonormal factors, with one weight per date.

    The matrix (one row per symbol) stays on the executors, which multiply it by a basis of at most ``width`` columns.
    Only the summed product (one row per date) is collected to the driver. The basis is refined by subspace iteration
    (Halko, Martinsson and Tropp, 2011) until the residual is negligible; a wider basis converges in fewer iterations.
    """
    spark = history.sparkSession
    vectors = materialize(return_vectors(history).drop("symbol"), "vectors")
    days = (
        vectors.select(explode("days").alias("day"))
        .agg(sort_array(collect_set("day")))
        .first()[0]
    )
    calendar = np.array(days, dtype=np.int32)
    if len(calendar) < num_factors:
        return spark.createDataFrame([], _SCHEMA)

    product = np.random.default_rng(seed).standard_normal(
        (len(calendar), min(max(width, num_factors), len(calendar)))
    )
    while True:
        basis = np.linalg.qr(product).Q
        product = _multiply_gram_matrix(vectors, calendar, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        eigvals = eigvals[::-1][:num_factors]
        eigvecs = eigvecs[:, ::-1][:, :num_factors]
        if (
            np.linalg.norm(product @ eigvecs - basis @ eigvecs * eigvals)
            <= _TOLERANCE * eigvals.sum()
        ):
            break

    weights = (basis @ eigvecs).T
    weights *= np.where(weights.sum(axis=1, keepdims=True) < 0, -1, 1)
    columns = {
        "factor_no": np.repeat(
            np.arange(1, num_factors + 1, dtype=np.int32), len(calendar)
        ),
        "trade_date": pa.array(np.tile(calendar, num_factors)).cast(pa.date32()),
        "weight": weights.ravel(),
    }
    return spark.createDataFrame(pa.table(columns), _SCHEMA)


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` for the return matrix ``X``."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            block = np.nan_to_num(
                to_dense_matrix(batch["days"], batch["returns"], calendar)
            )
            total += block.T @ (block @ basis)
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_products = vectors.mapInArrow(
        compute_partial_products, "cell bigint, part double"
    )
    cells = partial_products.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return cells.sort_by("cell")["total"].to_numpy().reshape(basis.shape)
