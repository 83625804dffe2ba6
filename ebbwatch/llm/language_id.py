"""Word-level language identification.

The scripts of a word's letters determine its candidate languages. Character n-grams score the word in each
candidate, and the Viterbi algorithm selects the labels with the highest total score, minus a penalty for each
language switch. An isolated foreign word thus takes its neighbours' label, while a passage gets its own span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, lit

from ebbwatch.llm.arrays import (
    from_binary_array,
    run_start_mask,
    to_list_array,
    segment_reduce,
)
from ebbwatch.llm.chains import TimeMajorOrder, viterbi
from ebbwatch.llm.frames import (
    SLICE_BYTES,
    add_text_columns,
    column,
    in_hash_sample,
    map_batches,
    slice_by_bytes,
    text_column,
)
from ebbwatch.llm.words import (
    CharClass,
    Words,
    to_code_points,
    classify_code_points,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of the major scripts. All other letters are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
# Minimum fraction of a language's letters for a script to count as one of its scripts.
_SCRIPT_SHARE = 0.02
_NGRAM_HASH_BITS = 18
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 4
# Fraction of a language's n-grams assumed to come from the background distribution of all languages.
_LOANWORD_RATE = 0.02
_HASH_MULTIPLIER = np.uint32(2654435761)
_SPACE = np.uint32(ord(" "))
# Start-of-word sentinel, larger than any code point.
_WORD_BOUNDARY = np.uint32(2**21)


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    # Log-probabilities indexed by (hashed n-gram, language), and a (script, language) mask of the scripts in use.
    gram_scores: np.ndarray
    writes: np.ndarray

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score and in-script letter count per (word, language), and the total letter count per word."""
        features = _WordFeatures(words)
        # Overlapping n-grams count each letter several times.
        position_scores = (
            sum(self.gram_scores.take(ngrams, axis=0) for ngrams in features.grams)
            / _MAX_NGRAM_LENGTH
        )
        script_matches = segment_reduce(
            self.writes.take(features.scripts, axis=0), features.letter_offsets
        )
        is_candidate = script_matches == script_matches.max(axis=1, keepdims=True)
        scores = np.where(
            is_candidate,
            segment_reduce(position_scores, features.gram_offsets),
            -np.inf,
        )
        return scores, script_matches, np.diff(features.letter_offsets)


def train_language_profiles(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    documents_per_language: int = 5000,
) -> LanguageProfiles:
    """Count each language's scripts and n-grams in a hash sample of up to about `documents_per_language` rows.

    Unlabelled rows are ignored, as are texts that are null or have no letters.
    """
    language = column(label).cast("string")
    labelled = documents.filter(language.isNotNull())
    doc_counts = dict(
        labelled.groupBy(language.alias("language"))
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has more than {MAX_LANGUAGES} languages")
    names = sorted(doc_counts)
    language_index = (
        array_position(lit(names).cast("array<string>"), language).cast("int") - 1
    )
    sample_fraction = get(
        lit([documents_per_language / doc_counts[name] for name in names]).cast(
            "array<double>"
        ),
        language_index,
    )
    sample = (
        labelled.filter(in_hash_sample(labelled, sample_fraction))
        .select(language_index, text_column(text))
        .toDF("language", "text")
    )

    feature_counts = map_batches(
        sample, "language int, feature int, count double", _count_features
    )
    feature_counts = (
        feature_counts.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((_NGRAM_BUCKETS + _NUM_SCRIPTS, len(names)), np.float32)
    counts[
        feature_counts["feature"].to_numpy(), feature_counts["language"].to_numpy()
    ] = feature_counts["count"].to_numpy()
    observed = np.flatnonzero(counts[_NGRAM_BUCKETS:].any(axis=0))
    ngram_probs, script_probs = (
        part[:, observed] / part[:, observed].sum(axis=0, dtype=float)
        for part in np.split(counts, [_NGRAM_BUCKETS])
    )
    background_probs = (ngram_probs.sum(axis=1, keepdims=True) + 1 / _NGRAM_BUCKETS) / (
        len(observed) + 1
    )
    scores = np.log(
        (1 - _LOANWORD_RATE) * ngram_probs + _LOANWORD_RATE * background_probs
    ).astype(np.float32, order="C")
    return LanguageProfiles(
        [names[i] for i in observed],
        scores,
        np.ascontiguousarray(script_probs >= _SCRIPT_SHARE),
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add `lang_pred` (the language covering the most letters), its `score` from 0 to 1, and `spans` (lang, start, end).

    The score is that language's fraction of the letters multiplied by its probability given its spans. Letters
    outside the language's scripts do not count towards it. Spans are in code points and end after their last word.

    Texts that are null or have no letters get `und`, a score of 0 and no spans, as do all texts if the profiles
    are empty. Texts are never truncated, and ties between languages are broken alphabetically. Duplicate rows are
    preserved, empty input produces empty output, and existing columns with the output names are overwritten.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)
    output_schema = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
    slice_bytes = 4 * SLICE_BYTES // max(4, len(profiles.languages))
    return add_text_columns(
        documents,
        text,
        output_schema,
        lambda texts: _identify_batch(texts, broadcast_profiles.value, switch_penalty),
        slice_bytes,
    )


def _build_script_table() -> np.ndarray:
    table = np.full(
        max(last for ranges in SCRIPT_RANGES.values() for _, last in ranges) + 2,
        _NUM_SCRIPTS - 1,
        np.uint8,
    )
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            table[first : last + 1] = script
    return table


_SCRIPT_BY_CODE_POINT = _build_script_table()


class _WordFeatures:
    """Per-letter scripts and hashed character n-grams for a batch of words. The n-grams include word boundaries."""

    def __init__(self, words: pa.Array):
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise(pc.utf8_lower(words), " ", "")
        )
        char_classes = classify_code_points(code_points)
        letter_positions = np.flatnonzero(char_classes <= CharClass.UPPER)
        self.scripts = _SCRIPT_BY_CODE_POINT.take(
            code_points[letter_positions], mode="clip"
        )
        self.letter_offsets = np.searchsorted(letter_positions, offsets)

        in_word = char_classes <= CharClass.MARK
        prev_in_word = np.roll(in_word, 1)
        ngram_positions = np.flatnonzero(in_word | prev_in_word)
        self.gram_offsets = np.searchsorted(ngram_positions, offsets)
        code_points = np.where(in_word, code_points, _SPACE)
        self.grams, context = [], np.uint32(0)
        for _ in range(_MAX_NGRAM_LENGTH):
            hashes = (context + code_points) * _HASH_MULTIPLIER
            self.grams.append(
                hashes[ngram_positions] >> np.uint32(32 - _NGRAM_HASH_BITS)
            )
            context = np.where(prev_in_word, np.roll(hashes, 1), _WORD_BOUNDARY)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.zeros(_NGRAM_BUCKETS + _NUM_SCRIPTS)
            for rows in slice_by_bytes(texts):
                words, frequencies = (
                    split_words(texts.take(rows)).strings.value_counts().flatten()
                )
                features = _WordFeatures(words)
                ngram_weights = np.repeat(
                    frequencies.to_numpy(), np.diff(features.gram_offsets)
                )
                letter_weights = np.repeat(
                    frequencies.to_numpy(), np.diff(features.letter_offsets)
                )
                counts[:_NGRAM_BUCKETS] += sum(
                    np.bincount(ngrams, ngram_weights, _NGRAM_BUCKETS)
                    for ngrams in features.grams
                )
                counts[_NGRAM_BUCKETS:] += np.bincount(
                    features.scripts, letter_weights, _NUM_SCRIPTS
                )
            feature_ids = np.flatnonzero(counts)
            yield np.full(len(feature_ids), language.as_py()), feature_ids, counts[
                feature_ids
            ]


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> tuple:
    num_texts = len(texts)
    names = pa.array([*profiles.languages, UNDETERMINED])
    if not profiles.languages:
        return [UNDETERMINED] * num_texts, np.zeros(num_texts), [[]] * num_texts
    words = split_words(texts)
    distinct_words, word_ids = words.distinct()
    scores, script_matches, letter_counts = profiles.score_words(distinct_words)
    scores, order = np.ascontiguousarray(scores.T), TimeMajorOrder(words.offsets)
    labels = viterbi(
        order, scores.take(word_ids[order.position], axis=1), switch_penalty
    )

    spans = np.append(
        np.flatnonzero(run_start_mask(labels, words.offsets)), len(labels)
    )
    row = np.searchsorted(words.offsets, spans[:-1], side="right") - 1
    language = labels[spans[:-1]]
    coverage = np.zeros((num_texts, len(scores)))
    np.add.at(
        coverage,
        (row, language),
        segment_reduce(script_matches.take(word_ids * len(scores) + labels), spans),
    )
    predicted = coverage.argmax(axis=1)

    log_likelihoods = np.zeros_like(coverage)
    is_predicted = language == predicted[row]
    span_scores = np.stack(
        [segment_reduce(word_scores.take(word_ids), spans) for word_scores in scores],
        axis=1,
    )
    np.add.at(log_likelihoods, row[is_predicted], span_scores[is_predicted])
    posterior = np.exp(
        log_likelihoods[np.arange(num_texts), predicted]
        - np.logaddexp.reduce(log_likelihoods, axis=1)
    )
    total_letters = segment_reduce(letter_counts.take(word_ids), words.offsets)
    score = (
        np.minimum(posterior, 1) * coverage.max(axis=1) / np.maximum(total_letters, 1)
    )

    has_letters = total_letters[row] > 0
    start, end = _spans_to_char_offsets(texts, words, row, spans)
    span_structs = pa.StructArray.from_arrays(
        [names.take(language), start, end], ["lang", "start", "end"]
    ).filter(has_letters)
    span_lists = to_list_array(
        span_structs, np.searchsorted(row[has_letters], np.arange(num_texts + 1))
    )
    return (
        names.take(np.where(total_letters > 0, predicted, len(scores))),
        score,
        span_lists,
    )


def _spans_to_char_offsets(
    texts: pa.Array, words: Words, row: np.ndarray, spans: np.ndarray
) -> list[pa.Array]:
    """Return the start and end offsets of each word span within its text, in code points."""
    data, text_offsets = from_binary_array(texts)
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    byte_offsets = np.stack(
        [text_offsets[row], words.starts[spans[:-1]], words.ends[spans[1:] - 1]]
    )
    text_start, start, end = byte_offsets - np.searchsorted(continuations, byte_offsets)
    return [pa.array(start - text_start), pa.array(end - text_start)]
