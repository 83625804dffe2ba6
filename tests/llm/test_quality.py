"""Tests for the label model on simulated votes, and for the quality scorer against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabelModel,
    TextProfile,
    train_quality_model,
    score_quality,
)
from ebbwatch.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import records


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.8, 0.6, 0.55, 0.55])
    is_good = rng.random(40_000) < 0.75
    votes = np.where(
        (rng.random((len(is_good), 6)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.04


def test_labelling_functions_overlap_on_low_quality_text_and_abstain_on_short_text():
    # Deliberately corrupt clean prose to create low-quality examples.
    words = generate_text(0, 100).split()
    corrupted_texts = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join([words[0]] * 100),
    ]
    profile = TextProfile(
        pa.array([" ".join(words), "Two words", None, *corrupted_texts])
    )
    clean_votes, short_votes, null_votes, *corrupted_votes = np.transpose(
        [labelling_fn.votes(profile) for labelling_fn in LABELLING_FUNCTIONS]
    )
    assert set(clean_votes) == {GOOD} and {*short_votes, *null_votes} == {ABSTAIN}
    assert all((votes == BAD).sum() >= 3 for votes in corrupted_votes)


def test_keeps_all_non_blank_texts_in_clean_corpus(spark):
    rows = edge_case_documents() + [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 200)
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "keep", "votes")
    actual = records(score_quality(documents_df, train_quality_model(documents_df)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(
        row["keep"] == bool((row["text"] or "").strip()) == (row["quality_score"] > 0)
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    model = train_quality_model(table(spark, []))
    assert score_quality(table(spark, []), model).collect() == []
    assert score_quality(table(spark, [(1, "words")]), model).first().keep


def test_query_agrees_with_human_labels(spark, data_dir):
    evaluation_df = document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        evaluation_df.selectExpr("quality", "CAST(keep AS INT) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
