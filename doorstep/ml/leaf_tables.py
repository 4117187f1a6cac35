"""Compute exact forest predictions with lookup tables instead of per-row tree traversal.

Each feature value maps to a bitmask of the leaves still reachable in each tree. The bitwise AND
of a row's masks has a single bit set, which identifies its leaf.

This module is pickled by value and shipped with the tasks. It imports nothing from the package,
so the package doesn't need to be installed on executors.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this depth, a tree's leaf bitmask fits in one 64-bit word.
MAX_DEPTH = 6

_ROWS_PER_STEP = 64
_NODE = re.compile(r"If \(feature (\d+) (?:<= (\S+)|in \{(\S+)\})\)|Predict: (\S+)")


class LeafTables:
    """Lookup tables built from a forest's ``toDebugString``.

    The forest's feature vector must hold one-hot categories followed by numeric features.
    """

    def __init__(
        self, description: str, category_counts: Sequence[int], num_numeric: int
    ):
        self._leaves, root_masks, splits = _parse_trees(description)
        self._categories = []
        self._thresholds = []
        self._reach = []
        offset = 0
        for count in category_counts:
            # Categories not used in any split share the last row of the lookup table.
            used_features = [
                feature for feature in splits if offset <= feature < offset + count
            ]
            category_to_row = np.full(count + 1, len(used_features))
            features = np.array([*used_features, -1])
            masks = np.tile(root_masks, (len(features), 1))
            for table_row, feature in enumerate(used_features):
                category_to_row[feature - offset] = table_row
                for tree_id, value, left_mask, right_mask in splits[feature]:
                    masks[:, tree_id] &= ~np.where(
                        (features == feature) == value, right_mask, left_mask
                    )
            self._categories.append(category_to_row)
            self._reach.append(masks)
            offset += count
        for feature in range(offset, offset + num_numeric):
            thresholds = np.unique([*(split[1] for split in splits[feature]), np.inf])
            masks = np.tile(root_masks, (len(thresholds), 1))
            for tree_id, value, left_mask, right_mask in splits[feature]:
                masks[:, tree_id] &= ~np.where(
                    thresholds <= value, right_mask, left_mask
                )
            self._thresholds.append(thresholds)
            self._reach.append(masks)

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the mean tree prediction, given category index columns followed by numeric ones."""
        numeric_columns = columns[len(self._categories) :]
        if np.isnan(numeric_columns).any():
            raise ValueError("a numeric feature is null or NaN")
        table_rows = [
            lookup[column.astype(int)]
            for lookup, column in zip(self._categories, columns)
        ]
        table_rows += map(np.searchsorted, self._thresholds, numeric_columns)
        tree_offsets = np.arange(0, self._leaves.size, 2**MAX_DEPTH)
        totals = np.empty(len(columns[0]))
        for start in range(0, len(totals), _ROWS_PER_STEP):
            batch = slice(start, start + _ROWS_PER_STEP)
            leaf_bits = reduce(
                np.bitwise_and,
                (masks[rows[batch]] for masks, rows in zip(self._reach, table_rows)),
            )
            leaf_indices = np.frexp(leaf_bits.astype(float))[1] - 1
            # Sum sequentially in tree order to match Spark ML's floating-point rounding.
            totals[batch] = self._leaves.take(tree_offsets + leaf_indices).cumsum(
                axis=1
            )[:, -1]
        return totals / len(tree_offsets)


def _parse_trees(
    description: str,
) -> tuple[np.ndarray, np.ndarray, dict[int, list[tuple]]]:
    """Return each tree's leaf values and full leaf bitmask, and the splits by feature index.

    Each split is a ``(tree_id, value, left_mask, right_mask)`` tuple.
    """
    trees = re.split(r"Tree \d+ \(weight", description)[1:]
    leaves = np.zeros((len(trees), 2**MAX_DEPTH))
    splits = defaultdict(list)

    def parse_subtree(tree_id: int, nodes: Iterator[re.Match], first_leaf: int) -> int:
        feature, threshold, category, prediction = next(nodes).groups()
        if prediction:
            leaves[tree_id, first_leaf] = float(prediction)
            return 1 << first_leaf
        left_mask = parse_subtree(tree_id, nodes, first_leaf)
        right_mask = parse_subtree(tree_id, nodes, left_mask.bit_length())
        value = float(threshold or category)
        splits[int(feature)].append(
            (tree_id, value, np.uint64(left_mask), np.uint64(right_mask))
        )
        return left_mask | right_mask

    root_masks = [
        parse_subtree(tree_id, _NODE.finditer(text), 0)
        for tree_id, text in enumerate(trees)
    ]
    return leaves, np.array(root_masks, np.uint64), splits
