"""Compute pairwise similarity of return vectors within groups without a self-join.

Each group is hash partitioned into blocks of bounded size, and each pair of blocks (a tile) is one unit of work. A task
multiplies the two blocks as matrices and emits only qualifying pairs. This spreads large groups across tasks, bounds
task memory by the block size and the number of days, and avoids materializing non-qualifying pairs as rows.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotelake.operators.joins import lookup_join
from quotelake.operators.layout import repartition_by_keys
from quotelake.scratch import materialize

BLOCK_SIZE = 1024

# Takes two blocks, each with one row per symbol, one column per day and NaN for missing returns. Returns two pairwise
# matrices: the scores (NaN for non-qualifying pairs) and the number of shared days.
Scorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_pairs(
    vectors: DataFrame,
    keys: Sequence[str],
    scorer: Scorer,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the qualifying pairs per group: ``keys``, ``symbol_a`` < ``symbol_b``, ``shared_days`` and ``score``.

    ``vectors`` must have the ``keys`` columns, ``symbol``, and the arrays ``days`` and ``returns``. It is read twice.
    """

    def score_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        left_idx, right_idx, scores, shared_days = _find_qualifying_pairs(tile, scorer)
        columns = {name: tile[name].take(left_idx) for name in keys}
        columns["symbol_a"] = tile["symbol"].take(np.minimum(left_idx, right_idx))
        columns["symbol_b"] = tile["symbol"].take(np.maximum(left_idx, right_idx))
        return pa.table(
            {**columns, "shared_days": shared_days.astype(np.int64), "score": scores}
        )

    pair_ddl = "symbol_a string, symbol_b string, shared_days bigint, score double"
    return _group_into_tiles(vectors, keys, block_size).applyInArrow(
        score_tile, f"{vectors.select(*keys).schema.toDDL()}, {pair_ddl}"
    )


def link_pairs(
    vectors: DataFrame,
    keys: Sequence[str],
    scorer: Scorer,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as ``score_pairs``, but at most one per symbol and tile."""

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        left_idx, right_idx, _scores, _shared_days = _find_qualifying_pairs(
            tile, scorer
        )
        roots = _find_component_roots(len(tile), left_idx, right_idx)
        non_root_idx = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "symbol": tile["symbol"].take(non_root_idx),
                "root": tile["symbol"].take(roots[non_root_idx]),
            }
        )

    return _group_into_tiles(vectors, keys, block_size).applyInArrow(
        build_tile_edges, "symbol string, root string"
    )


def to_dense_matrix(
    days: pa.ListArray, returns: pa.ListArray, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Convert sparse vectors to a matrix with one column per day of the sorted ``calendar`` (default: observed days)."""
    flat_days = days.flatten().to_numpy()
    calendar = np.unique(flat_days) if calendar is None else calendar
    matrix = np.full((len(days), len(calendar)), np.nan)
    row_idx = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    matrix[row_idx, np.searchsorted(calendar, flat_days)] = returns.flatten().to_numpy()
    return matrix


def cosine_scorer(min_score: float) -> Scorer:
    """Build a scorer that filters pairs by cosine similarity, treating missing returns as 0."""

    def normalize(block: np.ndarray) -> np.ndarray:
        filled = np.nan_to_num(block)
        return filled / np.linalg.norm(filled, axis=1, keepdims=True)

    def score(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.minimum(normalize(left) @ normalize(right).T, 1.0)
        return (
            np.where(scores >= min_score, scores, np.nan),
            _presence_mask(left) @ _presence_mask(right).T,
        )

    return score


def pearson_scorer(min_shared_days: int, min_score: float = -1.0) -> Scorer:
    """Build a scorer that filters pairs by Pearson correlation over shared days, on which neither may be constant."""

    def score(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask_x = _presence_mask(left)
        mask_y = _presence_mask(right)
        x, y = (
            np.nan_to_num(block - np.nanmedian(block, axis=1, keepdims=True))
            for block in (left, right)
        )
        shared_days = mask_x @ mask_y.T
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        with np.errstate(divide="ignore", invalid="ignore"):
            sq_dev_x = sum_sq_x - sum_x**2 / shared_days
            sq_dev_y = sum_sq_y - sum_y**2 / shared_days
            scores = (x @ y.T - sum_x * sum_y / shared_days) / np.sqrt(
                sq_dev_x * sq_dev_y
            )
        eligible = (shared_days >= min_shared_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
        # Catastrophic cancellation makes constant and low-variance series look alike, so recompute from raw returns.
        unstable = eligible & (
            (sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y)
        )
        for i, j in zip(*np.nonzero(unstable)):
            scores[i, j] = _pearson_correlation(left[i], right[j])
        scores = np.clip(scores, -1.0, 1.0)
        return np.where(eligible & (scores >= min_score), scores, np.nan), shared_days

    return score


def _group_into_tiles(
    vectors: DataFrame, keys: Sequence[str], block_size: int
) -> GroupedData:
    # Few groups need more than one block, so this lookup can usually be broadcast to avoid shuffling the vectors.
    large_groups = materialize(
        vectors.groupBy(*keys).count().filter(col("count") > block_size), "large-groups"
    )
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    tile_keys = [*keys, "low_block", "high_block"]
    tiled = (
        lookup_join(vectors, large_groups, keys)
        .withColumn("block", pmod(xxhash64("symbol"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(*tile_keys, "block", "symbol", "days", "returns")
    )
    return repartition_by_keys(tiled, *tile_keys).groupBy(*tile_keys)


def _find_qualifying_pairs(
    tile: pa.Table, scorer: Scorer
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices, the score and the shared day count for each qualifying pair in a tile."""
    matrix = to_dense_matrix(
        tile["days"].combine_chunks(), tile["returns"].combine_chunks()
    )
    block_ids = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left_idx = np.flatnonzero(block_ids == low)
    right_idx = np.flatnonzero(block_ids == high)
    scores, shared_days = scorer(matrix[left_idx], matrix[right_idx])
    qualifies = ~np.isnan(scores)
    i, j = np.nonzero(np.triu(qualifies, 1) if low == high else qualifies)
    return left_idx[i], right_idx[j], scores[i, j], shared_days[i, j]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _presence_mask(block: np.ndarray) -> np.ndarray:
    return (~np.isnan(block)).astype(np.float64)


def _pearson_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~np.isnan(x + y)
    x, y = x[both_present], y[both_present]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
