"""Tests for language and span detection on synthetic languages, and for accuracy on held-out documents."""

from collections import Counter

import pytest

from ebbwatch.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_profiles,
)
from ebbwatch.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
ACCENTED = ("é", "ch", "oux", "ba", "gri", "ço", "fy")
CYRILLIC = ("да", "ре", "ми", "жо", "щу")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(doc_id, generate_text(doc_id, 100), "plain") for doc_id in range(10)] + [
        (10, "123", "digits"),
        (11, None, "plain"),
    ]
    rows += [
        (doc_id, generate_text(doc_id, 100, ACCENTED), "accented")
        for doc_id in range(10)
    ] + [(None, generate_text(0, 9), None)]
    rows += [(0, generate_text(0, 50, CYRILLIC), "cyrillic")]
    return train_language_profiles(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    )


def run_language_id(spark, profiles, *texts):
    return sorted(
        identify_languages(table(spark, enumerate(texts)), profiles).collect()
    )


def test_detects_passage_spans_and_ignores_isolated_foreign_word(spark, profiles):
    passages = [
        ("accented", generate_text(50, 20, ACCENTED)),
        ("plain", generate_text(51, 60)),
        ("cyrillic", generate_text(52, 1, CYRILLIC)),
    ]
    mixed_doc, foreign_word_doc = run_language_id(
        spark,
        profiles,
        "\n ".join(text for _, text in passages),
        f"{generate_text(1, 9)} fy {generate_text(2, 9)}",
    )
    assert [
        (span.lang, mixed_doc.text[span.start : span.end]) for span in mixed_doc.spans
    ] == passages
    assert mixed_doc.lang_pred == "plain"
    assert mixed_doc.score == pytest.approx(
        sum(map(str.isalpha, passages[1][1])) / sum(map(str.isalpha, mixed_doc.text))
    )
    assert [span.lang for span in foreign_word_doc.spans] == ["plain"]


def test_falls_back_to_script_for_unseen_letters(spark, profiles):
    known_script, unknown_script = run_language_id(spark, profiles, "юэя ъы", "αβγ δε")
    assert (known_script.lang_pred, known_script.score) == ("cyrillic", 1)
    assert (
        unknown_script.lang_pred
        in profiles.languages
        == ["accented", "cyrillic", "plain"]
    )
    assert unknown_script.score == 0


def test_handles_edge_case_rows(spark, profiles):
    actual = records(
        identify_languages(
            with_conflicting_columns(table(spark, edge_case_documents()), "score"),
            profiles,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        edge_case_documents()
    )
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
        elif " " in row["text"]:
            assert row["lang_pred"] == "plain" and 0.99 < row["score"] <= 1


def test_handles_empty_input_and_rejects_too_many_languages(spark, profiles):
    assert identify_languages(table(spark, []), profiles).collect() == []
    assert (
        run_language_id(
            spark, train_language_profiles(table(spark, [], DOCUMENT_SCHEMA)), "words"
        )[0].lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="languages"):
        train_language_profiles(
            table(
                spark,
                [(doc_id, "a", str(doc_id)) for doc_id in range(MAX_LANGUAGES + 1)],
                DOCUMENT_SCHEMA,
            )
        )


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    held_out_df = document_languages(spark, data_dir).filter("held_out")
    evaluation_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    count, accuracy = evaluation_df.selectExpr(
        "count(*)", "avg(CAST(lang = lang_pred AS INT))"
    ).first()
    assert 200 < count < 300 and accuracy > 0.98
