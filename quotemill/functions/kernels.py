"""NumPy kernels that tasks run on blocks of return series. Spark assigns the series to blocks."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compare correlations at nine decimal places so floating-point error cannot affect their ranking.
SCORE_SCALE = 1e9
ROW_BATCH_SIZE = 1024
SUBTILE_ROWS = 256
DIRECTION_BATCH_SIZE = 1024


class NormalizedBlock(NamedTuple):
    """Mean-centred, L2-normalized series, so the dot product of two rows is their correlation."""

    tickers: pa.Array
    unit: np.ndarray
    length: np.ndarray


def _to_dense_matrix(
    series: pa.Table | pa.RecordBatch, ages: Sequence[int], fill_value: float
) -> np.ndarray:
    matrix = np.full((series.num_rows, len(ages)), fill_value)
    rows = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["ages"]).to_numpy()
    )
    columns = np.searchsorted(ages, pc.list_flatten(series["ages"]).to_numpy())
    matrix[rows, columns] = pc.list_flatten(series["returns"]).to_numpy()
    return matrix


def _iter_normalized_blocks(
    ages: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[NormalizedBlock]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_BATCH_SIZE):
            chunk = batch.slice(start, ROW_BATCH_SIZE)
            centred = _to_dense_matrix(chunk, ages, 0.0)
            centred -= centred.mean(axis=1, keepdims=True)
            norms = np.linalg.norm(centred, axis=1)
            yield NormalizedBlock(chunk["ticker"], centred / norms[:, None], norms)


def map_blocks(
    kernel: Callable, ages: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to each block of a partition and yield the resulting columns as a record batch."""
    for block in _iter_normalized_blocks(ages, batches):
        yield pa.record_batch(kernel(block))


def sum_blocks(
    kernel: Callable, ages: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the arrays that ``kernel`` returns for a partition's blocks, emitting one row per array position."""
    total = sum(map(kernel, _iter_normalized_blocks(ages, batches)))
    if isinstance(total, np.ndarray):
        yield pa.record_batch(
            {"position": np.arange(total.size), "part": total.astype(float)}
        )


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def solve_risk_parity_exposures(linear_coef: np.ndarray) -> np.ndarray:
    """Return the positive root of ``y * (y + linear_coef) = 1``. Numerically stable for coefficients of either sign."""
    return np.exp(-np.arcsinh(linear_coef / 2))


def top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` scores.

    Ties go to the lowest column index, and NaN is ignored.
    """
    remaining = np.where(np.isnan(scores), -np.inf, scores)
    row_indices = np.arange(len(remaining))
    top_indices = [np.empty((2, 0), int)]
    for _ in range(min(count, remaining.shape[1])):
        best_columns = remaining.argmax(axis=1)
        top_indices.append(
            np.stack([row_indices, best_columns])[
                :, remaining[row_indices, best_columns] > -np.inf
            ]
        )
        remaining[row_indices, best_columns] = -np.inf
    rows, columns = np.hstack(top_indices)
    return rows, columns


def _direct_correlation(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``x`` with each row of ``others`` over their common dates, centring on those dates only."""
    a, b = np.where(np.isnan(others), np.nan, x), np.where(np.isnan(x), np.nan, others)
    has_variance = (np.nanmin(a, axis=1) < np.nanmax(a, axis=1)) & (
        np.nanmin(b, axis=1) < np.nanmax(b, axis=1)
    )
    a, b = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (a, b)
    )
    return np.where(
        has_variance,
        (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)),
        np.nan,
    )


def pairwise_complete_correlations(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's number of common dates and its correlation over them. NaN marks missing values.

    The correlation is NaN if there are fewer than ``min_overlap`` common dates or either row is constant on them.
    """
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    overlap = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
        # Catastrophic cancellation makes constant and low-variance series indistinguishable, so recompute those pairs.
        is_unstable = (overlap >= min_overlap) & (
            (sq_dev_x <= 1e-3 * sum_sq_x) | (sq_dev_y <= 1e-3 * sum_sq_y)
        )
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            correlation[row, is_unstable[row]] = _direct_correlation(
                left[row], right[is_unstable[row]]
            )
    return overlap.astype(np.int64), np.where(
        overlap >= min_overlap, correlation.clip(-1, 1), np.nan
    )


class Subtile(NamedTuple):
    """A submatrix of a tile's correlations. ``left`` and ``right`` index the tile's series."""

    left: np.ndarray
    right: np.ndarray
    common: np.ndarray
    correlation: np.ndarray


def _unpack_tile(blocks: pa.Table) -> pa.Table:
    """Flatten a tile into series sorted by ticker, each flagged as ``is_left``, ``is_right`` or both."""
    series = pa.Table.from_struct_array(pc.list_flatten(blocks["series"]))
    sizes = pc.list_value_length(blocks["series"]).to_numpy()
    for flag, key_col in (("is_left", "low_block"), ("is_right", "high_block")):
        series = series.append_column(
            flag,
            [np.repeat(pc.equal(blocks["block"], blocks[key_col]).to_numpy(), sizes)],
        )
    return series.sort_by("ticker")


def _iter_subtiles(series: pa.Table, min_overlap: int) -> Iterator[Subtile]:
    """Yield subtiles covering every left-right pair. Only diagonal subtiles contain each pair twice."""
    matrix = _to_dense_matrix(
        series, np.unique(pc.list_flatten(series["ages"]).to_numpy()), np.nan
    )
    side_indices = [
        np.flatnonzero(series[flag].to_numpy()) for flag in ("is_left", "is_right")
    ]
    chunks = [
        [rows[i : i + SUBTILE_ROWS] for i in range(0, len(rows), SUBTILE_ROWS)]
        for rows in side_indices
    ]
    for chunk_index, left in enumerate(chunks[0]):
        for right in (
            chunks[0][chunk_index:] if np.array_equal(*side_indices) else chunks[1]
        ):
            overlap, correlation = pairwise_complete_correlations(
                matrix[left], matrix[right], min_overlap
            )
            if left is right:
                correlation = (correlation + correlation.T) / 2
                np.fill_diagonal(correlation, np.nan)
            yield Subtile(left, right, overlap, correlation)


def find_top_peers_in_tile(blocks: pa.Table, min_overlap: int, count: int) -> pa.Table:
    """Return each ticker's ``count`` most correlated peers within the tile."""
    series = _unpack_tile(blocks)
    empty = np.empty(0, int)
    candidates = [(empty, empty, empty, np.empty(0))]
    for subtile in _iter_subtiles(series, min_overlap):
        transposed = Subtile(
            subtile.right, subtile.left, subtile.common.T, subtile.correlation.T
        )
        for left, right, overlap, correlation in (
            [subtile] if subtile.left is subtile.right else [subtile, transposed]
        ):
            rows, columns = top_k_per_row(
                np.rint(np.ascontiguousarray(correlation) * SCORE_SCALE), count
            )
            candidates.append(
                (
                    left[rows],
                    right[columns],
                    overlap[rows, columns],
                    correlation[rows, columns],
                )
            )
    ticker_ids, peer_ids, overlap, correlation = map(np.concatenate, zip(*candidates))
    score = np.rint(correlation * SCORE_SCALE)
    order = np.lexsort((peer_ids, -score, ticker_ids))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(ticker_ids[order], ticker_ids[order])
        < count
    ]
    pairs = {
        "ticker": series["ticker"].take(ticker_ids[top_k]),
        "peer": series["ticker"].take(peer_ids[top_k]),
    }
    return pa.table(
        {
            **pairs,
            "common_days": overlap[top_k],
            "correlation": correlation[top_k],
            "score": score[top_k],
        }
    )


def find_spanning_edges_in_tile(
    blocks: pa.Table, min_overlap: int, threshold: float
) -> pa.Table:
    """Return at most one edge per ticker, preserving the connected components of the tile's correlation graph."""
    series = _unpack_tile(blocks)
    root = np.arange(series.num_rows)
    for subtile in _iter_subtiles(series, min_overlap):
        rows, columns = np.nonzero(
            np.rint(subtile.correlation * SCORE_SCALE) >= round(threshold * SCORE_SCALE)
        )
        a = root[subtile.left[rows]]
        b = root[subtile.right[columns]]
        while a.size:
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            is_unmerged = root[a] != root[b]
            a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    children = np.flatnonzero(root != np.arange(series.num_rows))
    return pa.table(
        {
            "node": series["ticker"].take(children),
            "parent": series["ticker"].take(root[children]),
        }
    )


def deal_by_projections(
    block: NormalizedBlock, deals: Sequence[int], cells: int
) -> dict:
    """Emit each series once per seed in ``deals``, with locality-sensitive hash keys that sort similar series together.

    ``cell`` identifies the nearest of a set of random directions, combined over several levels if there are many
    cells. ``signs`` is a signature of further random projections that recursively splits oversized cells.
    """
    num_levels = max(1, math.ceil(math.log(cells, DIRECTION_BATCH_SIZE)))
    num_directions = math.ceil(cells ** (1 / num_levels))
    num_dates = block.unit.shape[1]
    keys = []
    for seed in deals:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(num_levels, num_dates, num_directions))
        nearest = (
            block.unit
            @ (directions / np.linalg.norm(directions, axis=1, keepdims=True))
        ).argmax(axis=2)
        signatures = (block.unit @ rng.normal(size=(num_dates, 63)) > 0) @ (
            1 << np.arange(63)
        )
        keys.append(
            (
                np.full(len(signatures), seed),
                num_directions ** np.arange(num_levels) @ nearest,
                signatures,
            )
        )
    series_columns = {"ticker": block.tickers, "unit": to_arrow_lists(block.unit)}
    return dict(zip(("deal", "cell", "signs"), map(np.concatenate, zip(*keys)))) | {
        name: pa.concat_arrays([values] * len(deals))
        for name, values in series_columns.items()
    }


def _iter_cell_chunks(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches into chunks of at most ``max_rows`` rows with the same ``deal`` (seed) and ``cell``."""
    for batch in batches:
        seeds = batch["deal"].to_numpy()
        cell_ids = batch["cell"].to_numpy()
        boundaries = np.flatnonzero(np.diff(seeds) | np.diff(cell_ids)) + 1
        starts = np.union1d(boundaries, np.arange(0, len(batch), max_rows))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield seeds[start], cell_ids[start], batch[start:stop]


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.Table]:
    """Yield one bucket per cell, rebalancing skewed cells.

    Cells over twice ``target_size`` are split, and those of at most a quarter of it are merged with the next.
    """
    for _, chunks in groupby(
        _iter_cell_chunks(batches, target_size), key=lambda chunk: chunk[0]
    ):
        buffer, size, prev_cell = [], 0, None
        for _, cell, rows in chunks:
            if size + len(rows) > 2 * target_size or (
                cell != prev_cell and size > target_size / 4
            ):
                yield pa.Table.from_batches(buffer)
                buffer, size = [], 0
            buffer.append(rows)
            size, prev_cell = size + len(rows), cell
        yield pa.Table.from_batches(buffer)


def nearest_in_buckets(
    batches: Iterator[pa.RecordBatch], count: int, bucket_members: int
) -> Iterator[pa.RecordBatch]:
    """Yield each series' ``count`` nearest neighbours within its bucket. Input must be sorted by its hash keys."""
    for bucket in _iter_buckets(batches, bucket_members):
        bucket = bucket.sort_by("ticker")
        unit_vectors = (
            pc.list_flatten(bucket["unit"]).to_numpy().reshape(bucket.num_rows, -1)
        )
        scores = np.rint(unit_vectors @ unit_vectors.T * SCORE_SCALE)
        np.fill_diagonal(scores, np.nan)
        rows, columns = top_k_per_row(scores, count)
        pairs = {
            "ticker": bucket["ticker"].take(rows),
            "peer": bucket["ticker"].take(columns),
        }
        yield from pa.table(
            {**pairs, "correlation": scores[rows, columns] / SCORE_SCALE}
        ).to_batches()
