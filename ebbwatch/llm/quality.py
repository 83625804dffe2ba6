"""A weakly supervised text quality filter that needs no manual labels.

Heuristic labelling functions vote on each text, or abstain. Expectation-maximisation over the votes of the
whole corpus estimates each function's accuracy on good and on bad texts (Dawid and Skene, 1979). The resulting
soft labels train a linear scorer on hashed word shapes, which also covers texts on which all functions abstain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ebbwatch.llm.arrays import (
    segment_value_counts,
    from_binary_array,
    mix64,
    offsets_to_segment_ids,
    run_start_mask,
    to_binary_array,
    segment_reduce,
)
from ebbwatch.llm.descent import nesterov_descent
from ebbwatch.llm.frames import add_text_columns, column, in_hash_sample
from ebbwatch.llm.words import (
    CharClass,
    to_code_points,
    hash_shingles,
    classify_code_points,
    split_words,
)

ABSTAIN, GOOD, BAD = range(3)
FEATURES = 2**12

# Labelling functions abstain on texts with fewer words, where ratios are unreliable.
_MIN_WORDS = 10
# Prior probability that a labelling function votes BAD on a good and on a bad text, respectively.
_PRIOR_BAD_VOTE_RATES = np.array([[0.05], [0.6]])
# Weight of the prior as a fraction of the corpus. Keeps EM from splitting an all-good corpus into two classes.
_PRIOR_STRENGTH = 0.01
_EM_STEPS = 100
_L2_PENALTY = 1e-5


class TextProfile:
    """Word and character statistics for a batch of texts, used to compute votes and features."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        vocabulary, self._which = words.distinct()
        self._offsets = words.offsets
        self._points, self._bounds = to_code_points(vocabulary)
        self._kinds = classify_code_points(self._points)
        flat_indices = self._kinds.astype(np.intp) * len(
            vocabulary
        ) + offsets_to_segment_ids(self._bounds)
        self._by_kind = np.bincount(
            flat_indices, minlength=len(CharClass) * len(vocabulary)
        ).reshape(len(CharClass), -1)
        self._echoes = ~run_start_mask(self._which, self._offsets)
        self.words = np.diff(words.offsets)
        # These arrays hold one value per distinct word.
        self.length = np.diff(self._bounds)
        self.letters = self.characters(CharClass.LOWER, CharClass.UPPER, CharClass.MARK)

    def characters(self, *char_classes: CharClass) -> np.ndarray:
        """Count the characters of the given classes in each distinct word."""
        return self._by_kind[list(char_classes)].sum(axis=0)

    def ratio(
        self, numerator: np.ndarray, denominator: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum two per-word values over each text and divide them. The default denominator is the word count."""
        totals = (
            self.words
            if denominator is None
            else segment_reduce(denominator.take(self._which), self._offsets)
        )
        return segment_reduce(numerator.take(self._which), self._offsets) / np.maximum(
            totals, 1
        )

    def echo_share(self) -> np.ndarray:
        """Return the fraction of words that repeat the previous word."""
        return segment_reduce(self._echoes, self._offsets) / np.maximum(self.words, 1)

    def top_word_share(self) -> np.ndarray:
        _, counts, offsets = self._word_counts
        return segment_reduce(counts, offsets, np.maximum) / np.maximum(self.words, 1)

    def richness(self) -> np.ndarray:
        """Return the logarithmic type-token ratio, which is nearly independent of text length."""
        return np.log1p(np.diff(self._word_counts[2])) / np.log1p(
            np.maximum(self.words, 1)
        )

    def repeated_pair_share(self) -> np.ndarray:
        """Return the fraction of word bigrams that also occur earlier in the same text."""
        bigrams, offsets = hash_shingles(self._which.view(np.uint64), self._offsets, 2)
        return 1 - np.diff(segment_value_counts(bigrams, offsets)[2]) / np.maximum(
            np.diff(offsets), 1
        )

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's hashed word shapes and suffixes as sparse unit vectors (indices, values, offsets).

        A shape encodes a word's character classes, its bucketed length, and whether it repeats the previous word.
        """
        first = self._bounds[:-1]
        last = self._bounds[1:] - 1
        class_mask = np.packbits(self._by_kind > 0, axis=0)[0].astype(np.int64)
        shape = (
            (class_mask * 8 + self._kinds[first]) * 8 + self._kinds[last]
        ) * 32 + np.log2(self.length).astype(int)
        suffix = (
            self._points[last].astype(np.int64) << 20
            | self._kinds[np.maximum(last - 1, first)]
        )
        shape_hash, repeat_hash, suffix = (
            (mix64(3 * value + namespace) % FEATURES).astype(np.int32)
            for namespace, value in enumerate([shape, shape, suffix])
        )
        shape_features = np.where(
            self._echoes, repeat_hash.take(self._which), shape_hash.take(self._which)
        )
        feature_ids = np.stack(
            [shape_features, suffix.take(self._which)], axis=1
        ).ravel()
        indices, counts, offsets = segment_value_counts(feature_ids, 2 * self._offsets)
        return (
            indices,
            np.sqrt(counts / np.repeat(2 * self.words, np.diff(offsets))).astype(
                np.float32
            ),
            offsets,
        )

    @cached_property
    def _word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return segment_value_counts(self._which.astype(np.int32), self._offsets)


class LabellingFunction(NamedTuple):
    """Votes GOOD or BAD when a metric is at or beyond the `good` or `bad` threshold, and abstains in between."""

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good: float
    bad: float

    def votes(self, profile: TextProfile) -> np.ndarray:
        normalised = (self.measure(profile) - self.good) / (self.bad - self.good)
        return np.select(
            [profile.words < _MIN_WORDS, normalised <= 0, normalised >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "letters",
        lambda profile: profile.ratio(profile.letters, profile.length),
        0.88,
        0.78,
    ),
    LabellingFunction(
        "capitals",
        lambda profile: profile.ratio(
            profile.characters(CharClass.UPPER), profile.letters
        ),
        0.15,
        0.4,
    ),
    LabellingFunction(
        "digits",
        lambda profile: profile.ratio(
            profile.characters(CharClass.DIGIT), profile.length
        ),
        0.05,
        0.3,
    ),
    LabellingFunction(
        "symbols",
        lambda profile: profile.ratio(
            profile.characters(CharClass.SYMBOL), profile.length
        ),
        0.02,
        0.06,
    ),
    LabellingFunction(
        "exclamations",
        lambda profile: profile.ratio(profile.characters(CharClass.EXCLAMATION)),
        0.05,
        0.25,
    ),
    LabellingFunction(
        "noisy_words",
        lambda profile: profile.ratio(
            profile.characters(CharClass.SYMBOL, CharClass.EXCLAMATION) > 0
        ),
        0.1,
        0.2,
    ),
    LabellingFunction(
        "lower_case_words",
        lambda profile: profile.ratio(profile.characters(CharClass.LOWER) > 0),
        0.85,
        0.7,
    ),
    LabellingFunction(
        "letterless_words",
        lambda profile: profile.ratio(profile.letters == 0),
        0.1,
        0.25,
    ),
    LabellingFunction("echoes", TextProfile.echo_share, 0.08, 0.25),
    LabellingFunction("top_word", TextProfile.top_word_share, 0.15, 0.3),
    LabellingFunction("richness", TextProfile.richness, 0.8, 0.68),
    LabellingFunction("repeated_pairs", TextProfile.repeated_pair_share, 0.3, 0.6),
)


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    # Probability that a non-abstaining vote is BAD, indexed by true class (good, bad) and labelling function.
    alarms: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM on the distinct vote patterns and their counts."""
        pattern_weights = counts / max(counts.sum(), 1)
        p_good = 0.2 ** (votes == BAD).sum(axis=1)
        for _ in range(_EM_STEPS):
            mass = np.stack([p_good, 1 - p_good]) * pattern_weights
            bad_vote_rates = (
                mass @ (votes == BAD) + _PRIOR_STRENGTH * _PRIOR_BAD_VOTE_RATES
            ) / (mass @ (votes != ABSTAIN) + _PRIOR_STRENGTH)
            model = cls(
                float(
                    (mass[0].sum() + 0.9 * _PRIOR_STRENGTH)
                    / (mass.sum() + _PRIOR_STRENGTH)
                ),
                bad_vote_rates,
            )
            p_good = model.posterior(votes)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        return (
            self.good_share * (1 - self.alarms[0])
            + (1 - self.good_share) * self.alarms[1]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        false_positive_rate, true_positive_rate = self.alarms
        log_likelihood_ratio = (votes == BAD) @ np.log(
            false_positive_rate / true_positive_rate
        ) + (votes == GOOD) @ np.log(
            (1 - false_positive_rate) / (1 - true_positive_rate)
        )
        return _sigmoid(
            log_likelihood_ratio + np.log(self.good_share / (1 - self.good_share))
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    # One weight per hashed feature, followed by the intercept.
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame,
    text_col: str = "text",
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_samples: int = 10_000,
) -> QualityModel:
    """Fit the label model on the votes of all rows, and the scorer on a hash sample of at most `max_samples` rows.

    The label model only collects counts of distinct vote patterns to the driver, at most 3 ** len(labellers) rows.
    Texts without words provide no training signal. A model trained on an empty table keeps every text with words.
    """

    def encode_votes(profile: TextProfile) -> pa.Array:
        votes = np.stack(
            [labeller.votes(profile) for labeller in labellers], axis=1
        ).astype(np.uint8)
        return to_binary_array(
            votes.ravel(), len(labellers) * np.arange(len(votes) + 1)
        )

    def build_examples(texts: pa.Array) -> tuple:
        profile = TextProfile(texts)
        indices, values, offsets = profile.features()
        return (
            encode_votes(profile),
            to_binary_array(indices, offsets),
            to_binary_array(values, offsets),
        )

    def decode_votes(votes: pa.ChunkedArray) -> np.ndarray:
        return from_binary_array(votes)[0].reshape(-1, len(labellers))

    text_expr = column(text_col).alias("text")
    votes_df = add_text_columns(
        documents.select(text_expr),
        "text",
        "votes binary",
        lambda texts: [encode_votes(TextProfile(texts))],
    )
    patterns = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(decode_votes(patterns["votes"]), counts)

    sample = documents.filter(
        in_hash_sample(documents, max_samples / max(int(counts.sum()), 1))
    ).select(text_expr)
    sample = add_text_columns(
        sample, "text", "votes binary, indices binary, values binary", build_examples
    ).drop("text")
    sample = sample.filter("length(indices) > 0").distinct()
    sample = sample.orderBy(xxhash64(*sample.columns)).limit(max_samples).toArrow()
    (indices, offsets), (values, _) = from_binary_array(
        sample["indices"], np.int32
    ), from_binary_array(sample["values"], np.float32)
    return QualityModel(
        label_model,
        _fit_scorer(
            indices,
            values,
            offsets,
            label_model.posterior(decode_votes(sample["votes"])),
        ),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `quality_score`, the predicted probability that the text is good, and `keep` (score >= `threshold`).

    Null texts and texts without words score 0, and long texts are not truncated. Duplicate rows are preserved,
    empty input gives empty output, and existing output columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple:
        indices, values, offsets = TextProfile(texts).features()
        scores = np.where(
            np.diff(offsets) > 0, _predict(model.weights, indices, values, offsets), 0
        )
        return scores, scores >= threshold

    return add_text_columns(
        documents, text_col, "quality_score double, keep boolean", score_batch
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _predict(
    weights: np.ndarray, indices: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return _sigmoid(
        segment_reduce(weights.take(indices) * values, offsets) + weights[-1]
    )


def _fit_scorer(
    indices: np.ndarray, values: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels."""
    indices, sizes = indices.astype(np.intp), np.diff(offsets)

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (_predict(weights, indices, values, offsets) - targets) / max(
            len(targets), 1
        )
        feature_gradient = np.bincount(
            indices, np.repeat(errors, sizes) * values, FEATURES
        )
        return np.append(feature_gradient + _L2_PENALTY * weights[:-1], errors.sum())

    return nesterov_descent(gradient, np.zeros(FEATURES + 1), rate=6.0, steps=150)
