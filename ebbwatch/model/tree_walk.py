"""Sending a batch of rows down decision trees, with NumPy, inside a task.

`values` has one row per input row and one column per feature. `trees` is a namespace of arrays:

- per node: `children` (left and right; a leaf is its own child), `share` (of churners), and
  `test_of`, its place in the distinct splits, which are listed in `features` and `thresholds`;
- per tree: `roots`, `depths`, `leaves`, and `spans`, the range of its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

# Sifting needs a bit per row and node, and a leaf's number within its tree must fit a byte.
_MAX_BITSET_NODES = 50_000
_MAX_BITSET_LEAVES = 256


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix that is stored column by column."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if np.isnan(values).any():
        raise ValueError("A feature that the forest needs is missing from a row")
    return np.asfortranarray(values.reshape(len(vectors), width))


def vote_sums(
    trees: SimpleNamespace, values: np.ndarray, sizes: list[int]
) -> np.ndarray:
    """Per row and size, the leaf shares summed over the trees that are among the forest's first `size`."""
    sums = np.zeros((len(sizes), len(values)))
    for position, ends in enumerate(_find_leaves(trees, values), trees.first_position):
        sums[np.searchsorted(sizes, position, side="right") :] += trees.share[ends]
    return sums.T


def credit_sums(trees: SimpleNamespace, values: np.ndarray) -> np.ndarray:
    """Per row, the change of share at the splits on each feature, followed by the sum of leaf shares."""
    sums = np.zeros((len(values), values.shape[1] + 1))
    for root, span, ends in zip(trees.roots, trees.spans, _find_leaves(trees, values)):
        credits = np.zeros((len(span), sums.shape[1]))
        for parents in iter_internal_levels(trees.children, np.array([root])):
            features = trees.features[trees.test_of[parents]]
            for side in trees.children[parents].T:
                credits[side - span.start] = credits[parents - span.start]
                credits[side - span.start, features] += (
                    trees.share[side] - trees.share[parents]
                )
        credits[:, -1] = trees.share[span]
        sums += credits[ends - span.start]
    return sums


def count_classes_per_node(
    trees: SimpleNamespace, batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's (features, label) rows to the class counts of the nodes that they pass."""
    counts = np.zeros((len(trees.share), 2), np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for ends in _find_leaves(trees, as_matrix(batch.column(0), width)):
            np.add.at(counts.ravel(), 2 * ends + labels, 1)
    for parents in reversed(list(iter_internal_levels(trees.children, trees.roots))):
        counts[parents] = counts[trees.children[parents]].sum(axis=1)
    reached = counts.any(axis=1)
    yield pa.record_batch(
        [trees.node_ids[reached], *counts[reached].T],
        ["node_id", "class_0_count", "class_1_count"],
    )


def iter_internal_levels(
    children: np.ndarray, roots: np.ndarray
) -> Iterator[np.ndarray]:
    """The nodes that split, level by level from the roots."""
    nodes, visited = roots, 0
    while len(nodes := nodes[children[nodes, 0] != nodes]):
        visited += len(nodes)
        if visited > len(children):
            raise ValueError("The nodes do not form trees")
        yield nodes
        nodes = children[nodes].ravel()


def _find_leaves(trees: SimpleNamespace, values: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, the leaf that each row ends in."""
    is_small = (
        len(trees.share) <= _MAX_BITSET_NODES
        and max(map(len, trees.leaves)) <= _MAX_BITSET_LEAVES
    )
    return (
        _traverse_with_bitsets(trees, values)
        if is_small
        else _traverse_by_level(trees, values)
    )


def _traverse_by_level(
    trees: SimpleNamespace, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Move all rows down one level at a time, so that the work grows with the depth alone."""
    rows = np.arange(len(values))
    cells = values.ravel(order="F")
    children = trees.children.ravel()
    column_starts = trees.features[trees.test_of] * len(values)
    thresholds = trees.thresholds[trees.test_of]
    for root, depth in zip(trees.roots, trees.depths):
        nodes = np.full(len(values), root)
        for _ in range(depth):
            nodes = children[
                2 * nodes + (cells[column_starts[nodes] + rows] > thresholds[nodes])
            ]
        yield nodes


def _traverse_with_bitsets(
    trees: SimpleNamespace, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Keep one bit per row and node, set if the row gets there.

    This visits every node, but for many rows in one instruction, which beats walking small trees.
    """
    splits = zip(trees.features, trees.thresholds)
    goes_right = np.array(
        [np.packbits(values[:, feature] > threshold) for feature, threshold in splits]
    )
    arrives = np.zeros((len(trees.children), goes_right.shape[1]), np.uint8)
    arrives[trees.roots] = 0xFF
    for parents in iter_internal_levels(trees.children, trees.roots):
        left, right = trees.children[parents].T
        arrives[right] = arrives[parents] & goes_right[trees.test_of[parents]]
        arrives[left] = arrives[parents] ^ arrives[right]

    for leaves in trees.leaves:
        # Each binary digit of a row's leaf number says whether it arrives at any leaf with that digit set.
        numbers = np.zeros(len(values), np.uint8)
        for digit in reversed(range((len(leaves) - 1).bit_length())):
            with_digit = leaves[(np.arange(len(leaves)) >> digit) % 2 == 1]
            numbers = 2 * numbers + np.unpackbits(
                np.bitwise_or.reduce(arrives[with_digit]), count=len(values)
            )
        yield leaves.take(numbers)
