"""Executor-side random forest training: per-partition quantile summaries and bootstrap statistics.

This module is pickled by value and imports nothing from the package, so the package does not need
to be installed on executors.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAT_COLUMNS = ("draws", "labels", "squares")
HISTOGRAM_SCHEMA = (
    "node long, feature long, bin long, draws double, labels double, squares double"
)
SUMMARY_SCHEMA = "feature long, value double, rows long"
CELL_SCHEMA = (
    "bins array<int>, row_numbers array<long>, labels array<double>, sums array<double>"
)

_QUANTILE_SUMMARY_SIZE = 512
_ROWS_PER_STEP = 1024
_BINS_IN_MEMORY = 256

# Smaller cells are cheap to resample, and their statistics would take far more space than the rows.
_MIN_ROWS_TO_PREAGGREGATE = 32


def equal_frequency_boundaries(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the last index in ``counts`` of up to ``max_bins`` roughly equal-frequency bins."""
    if len(counts) <= max_bins:
        return np.arange(len(counts))
    cumulative = np.cumsum(counts)
    return np.unique(
        np.searchsorted(
            cumulative * max_bins, cumulative[-1] * np.arange(1, max_bins + 1)
        )
    )


def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield value counts for each column, reduced to quantiles for high-cardinality columns."""
    if not (partition_batches := list(batches)):
        return
    for feature, column in enumerate(pa.Table.from_batches(partition_batches).columns):
        values, counts = np.unique(column.to_numpy().astype(float), return_counts=True)
        boundaries = equal_frequency_boundaries(counts, _QUANTILE_SUMMARY_SIZE)
        row_counts = np.diff(np.cumsum(counts)[boundaries], prepend=0)
        columns = [np.full(len(boundaries), feature), values[boundaries], row_counts]
        yield pa.record_batch(columns, ["feature", "value", "rows"])


def bootstrap_counts(row_numbers: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Return independent Poisson(1) bootstrap sample counts for each row and tree.

    Counts come from a SplitMix64 hash of seed, row and tree, so they needn't be stored between
    passes.
    """
    num_hashes = math.ceil(trees / 4)
    increment = np.uint64(0x9E3779B97F4A7C15)
    row_seeds = _mix_bits(
        row_numbers.astype(np.uint64) * increment + np.uint64(seed % 2**64)
    )
    bits = _mix_bits(
        row_seeds[:, None] + np.arange(1, num_hashes + 1, dtype=np.uint64) * increment
    )
    return _POISSON_QUANTILES.take(bits.view(np.uint16)[:, :trees])


def fold_cells(
    trees: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows with identical bins into cells, emitting one row per cell.

    Each input row holds its bins, row number and label. All rows in a cell follow the same path
    through any tree. Large cells are pre-aggregated to per-tree :data:`STAT_COLUMNS`, so their
    downstream cost is independent of their row count. Smaller cells keep their rows.
    """
    for batch in filter(len, batches):
        *columns, row_numbers, labels = (column.to_numpy() for column in batch.columns)
        bins = np.column_stack(columns)
        starts = np.flatnonzero(np.r_[True, (bins[1:] != bins[:-1]).any(axis=1)])
        sizes = np.diff(starts, append=len(bins))
        is_large = sizes >= _MIN_ROWS_TO_PREAGGREGATE
        agg_mask = np.repeat(is_large, sizes)
        stats = _compute_bootstrap_stats(
            row_numbers[agg_mask], labels[agg_mask], sizes[is_large], trees, seed
        )
        cells = [
            _to_list_array(bins[starts], np.full(len(starts), len(columns))),
            _to_list_array(row_numbers[~agg_mask], sizes * ~is_large),
            _to_list_array(labels[~agg_mask], sizes * ~is_large),
            _to_list_array(stats, len(STAT_COLUMNS) * trees * is_large),
        ]
        yield pa.record_batch(cells, ["bins", "row_numbers", "labels", "sums"])


def histograms(
    trees: int,
    seed: int,
    levels: Sequence[np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate :data:`STAT_COLUMNS` by feature and bin for each node directly below ``levels``.

    Input rows come from :func:`fold_cells`. Each completed level holds, per node, the split feature
    and the first and last bins routed left. Node ``n`` has children ``2n`` and ``2n + 1``.
    """
    num_nodes = trees << len(levels)
    totals = defaultdict(lambda: np.zeros((len(STAT_COLUMNS), num_nodes)))
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            cell_bins, stats = _get_cell_stats(
                batch.slice(start, _ROWS_PER_STEP), trees, seed
            )
            nodes = _route_to_nodes(cell_bins, trees, levels)
            for feature, column in enumerate(cell_bins.T):
                for bin_no in np.unique(column):
                    cell_indices = np.flatnonzero(column == bin_no)
                    node_ids = nodes[cell_indices].ravel()
                    for total, stat in zip(totals[feature, bin_no], stats, strict=True):
                        total += np.bincount(
                            node_ids, stat[cell_indices].ravel(), num_nodes
                        )
            if len(totals) > _BINS_IN_MEMORY:
                yield _flush_histograms(totals)
    if totals:
        yield _flush_histograms(totals)


def _get_cell_stats(
    cells: pa.RecordBatch, trees: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's bins and per-tree :data:`STAT_COLUMNS`, computed if not pre-aggregated."""
    bins, row_numbers, labels, precomputed = (
        column.flatten().to_numpy() for column in cells.columns
    )
    sizes = cells["labels"].value_lengths().to_numpy()
    stats = _compute_bootstrap_stats(row_numbers, labels, sizes, trees, seed)
    stats[sizes == 0] = precomputed.reshape(-1, len(STAT_COLUMNS), trees)
    return bins.reshape(len(cells), -1), stats.swapaxes(0, 1)


def _compute_bootstrap_stats(
    row_numbers: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    trees: int,
    seed: int,
) -> np.ndarray:
    """Compute per-tree :data:`STAT_COLUMNS` for consecutive row groups of the given ``sizes``."""
    stats = np.zeros((len(sizes), len(STAT_COLUMNS), trees))
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(labels), _ROWS_PER_STEP):
        row_slice = slice(start, start + _ROWS_PER_STEP)
        counts = bootstrap_counts(row_numbers[row_slice], trees, seed).astype(float)
        powers = np.stack(
            [np.ones(len(counts)), labels[row_slice], labels[row_slice] ** 2]
        )
        groups, group_starts = np.unique(group_ids[row_slice], return_index=True)
        for group, (a, b) in zip(
            groups.tolist(), pairwise([*group_starts.tolist(), len(counts)])
        ):
            stats[group] += powers[:, a:b] @ counts[a:b]
    return stats


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], values.ravel())


def _route_to_nodes(
    cell_bins: np.ndarray, trees: int, levels: Sequence[np.ndarray]
) -> np.ndarray:
    nodes = np.tile(np.arange(trees), (len(cell_bins), 1))
    offsets = np.arange(0, cell_bins.size, cell_bins.shape[1])[:, None]
    for feature, first_bin, last_bin in levels:
        bins = cell_bins.take(offsets + feature.take(nodes))
        nodes = 2 * nodes + (
            (bins < first_bin.take(nodes)) | (bins > last_bin.take(nodes))
        )
    return nodes


def _flush_histograms(totals: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    keys = np.array(list(totals), np.int64)
    stats = np.stack(list(totals.values()), axis=1)
    totals.clear()
    key_indices, node_ids = np.nonzero(stats[0])
    columns = [node_ids, *keys[key_indices].T, *stats[:, key_indices, node_ids]]
    return pa.record_batch(columns, ["node", "feature", "bin", *STAT_COLUMNS])


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


def _poisson_quantiles() -> np.ndarray:
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


_POISSON_QUANTILES = _poisson_quantiles()
