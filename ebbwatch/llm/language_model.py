"""Training and likelihood scoring for a hidden Markov model of word sequences.

A text is tokenised into ASCII-lowercased words followed by an end token. Hidden states emit symbols: each frequent
word has its own symbol, and all other words map to spelling-based classes, within which their corpus counts
determine their probabilities. The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number
of words is broadcast and the rest are looked up with a join, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from ebbwatch.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    segment_reduce,
)
from ebbwatch.llm.chains import TimeMajorOrder, forward, forward_backward
from ebbwatch.llm.frames import (
    ROW_STRUCT,
    add_text_columns,
    column,
    in_hash_sample,
    map_batches,
    slice_by_bytes,
    text_column,
    unnest_columns,
)
from ebbwatch.llm.words import split_words
from ebbwatch.operators.columns import content_hash
from ebbwatch.session import stored

# Words are never empty, so the empty string can mark the end of a text.
END_TOKEN = ""
NUM_WORD_CLASSES = 1024

# Additive smoothing applied to every count. One extra vocabulary entry represents all unknown words.
_SMOOTHING = 0.5
_FREQUENCY_LEVEL_SQL = "CAST(4 * log2(count) AS INT)"
# Sample used to fit the initial parameters: number of runs, tokens per run, and maximum text size in bytes.
_SEED_RUNS = 1024
_SEED_RUN_TOKENS = 48
_SEED_TEXT_BYTES = 2**15
_WARM_START_STEPS = 30


@dataclass(frozen=True)
class Lexicon:
    """`END_TOKEN` followed by the most frequent words, with counts. The first `symbols` entries have their own symbol."""

    words: pa.Array
    counts: np.ndarray
    symbols: int

    def only_symbols(self) -> Lexicon:
        return Lexicon(
            self.words.take(np.arange(self.symbols)),
            self.counts[: self.symbols],
            self.symbols,
        )


class Tokens:
    """A tokenised batch of texts: lexicon indices (-1 if absent), emission symbols and per-text offsets."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        words = split_words(pc.ascii_lower(texts))
        indices = (
            pc.index_in(words.strings, value_set=lexicon.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.intp)
        )
        symbols = indices.copy()
        class_positions = np.flatnonzero((indices < 0) | (indices >= lexicon.symbols))
        symbols[class_positions] = lexicon.symbols + word_classes(
            words.strings.take(class_positions)
        )
        self.places, self.symbols = (
            np.insert(values, words.offsets[1:], 0) for values in (indices, symbols)
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self._words = words
        self._unlisted = np.flatnonzero(indices < 0)

    def unlisted_words(self) -> pa.Array:
        """Return the words of each text that are not in the lexicon."""
        return to_list_array(
            self._words.strings.take(self._unlisted),
            np.searchsorted(self._unlisted, self._words.offsets),
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    start: np.ndarray
    # Indexed by (source state, target state).
    transitions: np.ndarray
    # Indexed by (symbol, state).
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step. `counts` has one row of start counts, then one row per state and one per symbol."""
        num_states = counts.shape[1]
        transitions = counts[: num_states + 1] + _SMOOTHING / num_states
        emission_counts = counts[num_states + 1 :]
        state_counts = emission_counts.sum(axis=0) + 1
        emission_counts = (
            emission_counts + _SMOOTHING * state_counts / state_counts.sum()
        )
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        return cls(
            transitions[0],
            transitions[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step on a batch of symbol sequences."""
        order = TimeMajorOrder(offsets)
        symbols = symbols[order.position]
        # Only the ratios between states matter here, so single precision is sufficient.
        ratios = (self.emissions / self.emissions.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        start = self.start.astype(np.float32)
        transitions = self.transitions.astype(np.float32)
        posteriors, transition_counts = forward_backward(
            order, ratios.take(symbols, axis=0), start, transitions
        )
        emission_counts = [
            np.bincount(symbols, weights, len(ratios)) for weights in posteriors.T
        ]
        return np.vstack(
            [
                posteriors[order.first].sum(axis=0),
                transition_counts,
                np.transpose(emission_counts),
            ]
        )

    def log10_likelihood(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalised over all state paths."""
        order = TimeMajorOrder(offsets)
        scales = forward(
            order,
            self.emissions.take(symbols[order.position], axis=0),
            self.start,
            self.transitions,
        )
        return np.bincount(order.sequence, np.log10(scales[:, 0]), len(offsets) - 1)


@dataclass(frozen=True)
class LanguageModel:
    chain: HiddenMarkovModel
    lexicon: Lexicon
    # (word, count) rows for the words that are not in the lexicon.
    rare_words: DataFrame
    # Total smoothed word count per class, including the class's unknown-word entry.
    class_totals: np.ndarray
    tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    states: int = 12,
    passes: int = 2,
    max_symbols: int = 2**14,
    min_symbol_count: int = 5,
    lexicon_words: int = 2**18,
    seed_documents: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and run `passes` Baum-Welch iterations over the full corpus.

    Each task accumulates the expected counts of its texts, and Spark sums them by symbol. Only initialisation
    uses a hash sample, of at most `seed_documents` rows. At most `lexicon_words` words are broadcast.
    A null text is treated as empty and contributes only the end token. Duplicate rows are each counted.
    Empty input produces a model in which all symbols are equally likely.
    """
    texts = documents.select(text_column(text).alias("text"))
    partial_counts = map_batches(
        texts, "word string, class int, count long", _count_words
    )
    vocabulary = stored(
        partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )

    # Fill the lexicon with as many whole frequency levels as fit, to avoid sorting the vocabulary.
    summary = (
        vocabulary.groupBy("class", expr(_FREQUENCY_LEVEL_SQL))
        .agg(count("*"), F.sum("count"))
        .toArrow()
    )
    word_class, level, distinct_counts, token_counts = (
        values.to_numpy() for values in summary.columns
    )
    min_level = int(
        np.count_nonzero(
            np.cumsum(np.bincount(level, distinct_counts)[::-1]) > lexicon_words
        )
    )
    in_lexicon = expr(f"{_FREQUENCY_LEVEL_SQL} >= {min_level}") | (
        col("word") == END_TOKEN
    )
    lexicon = _build_lexicon(
        vocabulary.filter(in_lexicon).select("word", "count").toArrow(),
        max_symbols,
        min_symbol_count,
    )

    symbol_lexicon = lexicon.only_symbols()
    class_totals = _SMOOTHING + np.bincount(
        word_class, token_counts + _SMOOTHING * distinct_counts, NUM_WORD_CLASSES
    )
    class_totals -= np.bincount(
        word_classes(symbol_lexicon.words),
        symbol_lexicon.counts + _SMOOTHING * (symbol_lexicon.counts > 0),
        NUM_WORD_CLASSES,
    )

    sampled_docs = documents.filter(
        in_hash_sample(documents, 2 * seed_documents / max(int(lexicon.counts[0]), 1))
    )
    short_docs = sampled_docs.filter(octet_length(column(text)) <= _SEED_TEXT_BYTES)
    sample = (
        short_docs.orderBy(content_hash(short_docs))
        .limit(seed_documents)
        .select(text_column(text))
        .toArrow()
    )
    hmm = _initialize_hmm(
        Tokens(sample[0].combine_chunks(), symbol_lexicon),
        symbol_lexicon.symbols + NUM_WORD_CLASSES,
        states,
        seed,
    )
    for _ in range(passes):
        hmm = _baum_welch_round(texts, symbol_lexicon, hmm)
    rare_words = vocabulary.filter(~in_lexicon).select("word", "count")
    return LanguageModel(
        hmm,
        lexicon,
        rare_words,
        class_totals,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def score_likelihood(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `score` is the log10 probability of the whole text under the model. `base_score` is the same under a unigram
    model with additive smoothing of 0.5. A token is known if it occurred in training.

    A null text is treated as empty and has only the end token. Scaling prevents underflow on long texts. Duplicate
    rows are preserved, empty input produces empty output, and existing columns with the output names are overwritten.
    """
    smoothed_total = model.tokens + _SMOOTHING * (model.distinct_tokens + 1)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.chain, model.lexicon, model.class_totals, smoothed_total)
    )
    # The struct needs at least one field, so add a placeholder that an output column will overwrite.
    with_placeholder = documents.withColumn("score", lit(0.0))
    rows = with_placeholder.select(
        struct(*map(column, with_placeholder.drop(text).columns)).alias(ROW_STRUCT),
        column(text).alias("text"),
    )
    score_schema = "n_tokens long, n_known long, base_score double, score double, unlisted array<string>"
    rows = add_text_columns(
        rows,
        "text",
        score_schema,
        lambda texts: _score_batch(texts, *broadcast_model.value),
    ).drop("text")
    rows = stored(rows.withColumn("serial", monotonically_increasing_id()))

    # Words outside the lexicon were scored as unknown. Their true counts add the same correction to both scores.
    rare_matches = rows.select("serial", explode("unlisted").alias("word")).join(
        model.rare_words, "word"
    )
    correction = F.sum(log10(col("count") / _SMOOTHING + 1))
    corrections = rare_matches.groupBy("serial").agg(
        count("*").alias("found"), correction.alias("gain")
    )
    outputs = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + zeroifnull("found"),
        "train_tokens": lit(model.tokens).cast("long"),
        "base_score": col("base_score") + zeroifnull("gain"),
        "score": col("score") + zeroifnull("gain"),
    }
    return unnest_columns(
        rows.drop("unlisted").join(corrections, "serial", "left").withColumns(outputs),
        list(outputs),
    )


def word_classes(words: pa.Array) -> np.ndarray:
    """Return each word's class by hashing its first two bytes and its last byte."""
    data, offsets = from_binary_array(words)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = offsets[1:] - 1
    signature = (
        data[first].astype(np.int64) * 256 + data[np.minimum(first + 1, last)]
    ) * 256 + data[last]
    return (mix64(signature * (last >= first)) % np.uint64(NUM_WORD_CLASSES)).astype(
        np.intp
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        partial_counts = [pa.table({"values": [END_TOKEN], "counts": [len(batch)]})]
        for rows in slice_by_bytes(batch["text"]):
            words = split_words(pc.ascii_lower(batch["text"].take(rows))).strings
            partial_counts.append(pa.Table.from_struct_array(words.value_counts()))
        merged = (
            pa.concat_tables(partial_counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        yield merged["values"], word_classes(merged["values"]), merged["counts_sum"]


def _build_lexicon(
    word_counts: pa.Table, max_symbols: int, min_symbol_count: int
) -> Lexicon:
    end_token_count = (
        pc.sum(word_counts.filter(pc.field("word") == END_TOKEN)["count"]).as_py() or 0
    )
    words = word_counts.filter(pc.field("word") != END_TOKEN).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = np.append(end_token_count, words["count"].to_numpy())
    num_symbols = min(
        max_symbols, 1 + int(np.count_nonzero(counts[1:] >= min_symbol_count))
    )
    return Lexicon(
        pa.concat_arrays([pa.array([END_TOKEN]), *words["word"].chunks]),
        counts,
        num_symbols,
    )


def _initialize_hmm(
    sample: Tokens, num_symbols: int, num_states: int, seed: int
) -> HiddenMarkovModel:
    """Warm-start the model on short sampled runs, breaking state symmetry so that few full passes are needed."""
    rng = np.random.default_rng(seed)
    starts = rng.permutation(np.arange(0, len(sample.symbols), _SEED_RUN_TOKENS))[
        :_SEED_RUNS
    ]
    lengths = np.minimum(_SEED_RUN_TOKENS, len(sample.symbols) - starts)
    runs = sample.symbols[concat_ranges(starts, lengths)]
    # Assign each run to one state and favour self-transitions, so that states learn to represent types of text.
    emission_counts = np.zeros((num_symbols, num_states))
    np.add.at(
        emission_counts,
        (runs, np.repeat(rng.integers(num_states, size=len(starts)), lengths)),
        1,
    )
    emission_counts += emission_counts.mean(axis=1, keepdims=True) * num_states
    hmm = HiddenMarkovModel.from_counts(
        np.vstack(
            [
                np.ones(num_states),
                _SEED_RUN_TOKENS * np.eye(num_states),
                emission_counts,
            ]
        )
    )
    for _ in range(_WARM_START_STEPS):
        hmm = HiddenMarkovModel.from_counts(
            hmm.expected_counts(runs, lengths_to_offsets(lengths))
        )
    return hmm


def _baum_welch_round(
    texts: DataFrame, lexicon: Lexicon, hmm: HiddenMarkovModel
) -> HiddenMarkovModel:
    broadcast_model = texts.sparkSession.sparkContext.broadcast((lexicon, hmm))
    num_states = len(hmm.start)
    shape = (1 + num_states + len(hmm.emissions), num_states)

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        task_lexicon, task_hmm = broadcast_model.value
        expected = np.zeros(shape)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                tokens = Tokens(batch["text"].take(rows), task_lexicon)
                expected += task_hmm.expected_counts(tokens.symbols, tokens.offsets)
        nonzero_rows = np.flatnonzero(expected.any(axis=1))
        yield nonzero_rows, *expected[nonzero_rows].T

    state_columns = [f"state_{state}" for state in range(num_states)]
    partial_counts = map_batches(
        texts,
        ", ".join(["row int", *(f"{name} double" for name in state_columns)]),
        compute_expected_counts,
    )
    row, *sums = partial_counts.groupBy("row").sum(*state_columns).toArrow().columns
    counts = np.zeros(shape)
    counts[row.to_numpy()] = np.transpose([values.to_numpy() for values in sums])
    return HiddenMarkovModel.from_counts(counts)


def _score_batch(
    texts: pa.Array,
    hmm: HiddenMarkovModel,
    lexicon: Lexicon,
    class_totals: np.ndarray,
    smoothed_total: float,
) -> tuple:
    tokens = Tokens(texts, lexicon)
    counts = np.append(lexicon.counts, 0)
    log_counts = np.log10(counts + _SMOOTHING)[tokens.places]
    in_class_log_probs = log_counts - np.log10(class_totals).take(
        tokens.symbols - lexicon.symbols, mode="clip"
    )
    in_class_log_probs[tokens.symbols < lexicon.symbols] = 0
    lengths = np.diff(tokens.offsets)
    return (
        lengths,
        segment_reduce((counts > 0)[tokens.places], tokens.offsets),
        segment_reduce(log_counts, tokens.offsets) - lengths * np.log10(smoothed_total),
        segment_reduce(in_class_log_probs, tokens.offsets)
        + hmm.log10_likelihood(tokens.symbols, tokens.offsets),
        tokens.unlisted_words(),
    )
