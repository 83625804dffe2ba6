"""Forward, forward-backward and Viterbi algorithms, vectorized over a batch of sequences."""

from __future__ import annotations

import numpy as np

from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class TimeMajorOrder:
    """Time-major layout for variable-length sequences: all first elements, then all second elements, and so on.

    Sequences are sorted by descending length, so each time step is a single operation on two slices.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self.sequence = np.argsort(-lengths, kind="stable")[
            concat_ranges(0, batch_sizes)
        ]
        self.position = offsets[self.sequence] + offsets_to_segment_ids(step_offsets)
        bounds = step_offsets.tolist()
        self.first = slice(0, bounds[1])
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Convert values from time-major order back to sequence-major order."""
        restored = np.empty_like(values)
        restored[self.position] = values
        return restored


def forward(
    order: TimeMajorOrder,
    weights: np.ndarray,
    initial: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Convert per-position state weights to forward probabilities in place and return the scaling factors.

    The product of a sequence's scaling factors is the total weight of all its paths.
    """
    ones = np.ones((len(initial), 1), weights.dtype)
    scales = np.empty((len(weights), 1), weights.dtype)
    for prev_step, step in [(None, order.first), *order.steps]:
        alpha = weights[step]
        alpha *= (
            initial if prev_step is None else np.dot(weights[prev_step], transitions)
        )
        alpha /= np.dot(alpha, ones, out=scales[step])
    return scales


def forward_backward(
    order: TimeMajorOrder,
    weights: np.ndarray,
    initial: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior state probabilities at each position and the expected transition counts.

    `weights` is overwritten in place.
    """
    posteriors = weights.copy()
    weights /= forward(order, posteriors, initial, transitions)
    pair_weights = np.zeros(transitions.shape)
    transitions_t = np.ascontiguousarray(transitions.T)
    for prev_step, step in reversed(order.steps):
        weighted_beta = weights[step]
        alpha = posteriors[prev_step]
        pair_weights += np.dot(alpha.T, weighted_beta)
        beta = np.dot(weighted_beta, transitions_t)
        alpha *= beta
        weights[prev_step] *= beta
    return posteriors, pair_weights * transitions


def viterbi(
    order: TimeMajorOrder, scores: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the highest-scoring label path of each sequence, subtracting `switch_penalty` per label change.

    `scores` has one row per label and one column per position in `order`, and is overwritten in place. Labels are
    returned in sequence-major order. Ties prefer the next position's label, then the lowest label.
    """
    for prev_step, step in order.steps:
        prev_scores = scores[:, prev_step]
        scores[:, step] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )
    labels = scores.argmax(axis=0)
    positions = np.arange(scores.shape[1])
    can_keep_label = scores - scores.max(axis=0) >= -switch_penalty
    for prev_step, step in reversed(order.steps):
        next_labels = labels[step]
        np.copyto(
            labels[prev_step],
            next_labels,
            where=can_keep_label[next_labels, positions[prev_step]],
        )
    return order.restore(labels)
