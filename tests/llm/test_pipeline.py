"""Tests that each corpus pipeline stage drops exactly the expected rows, using synthetic documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 50 + doc_id), "plain") for doc_id in range(100)
]
CLEAN_ROWS += [
    (None, generate_text("no id", 80), None),
    (100, generate_text("long", 40_000), "plain"),
]
DROPPED_ROWS_BY_STAGE = {
    "quality_classifier": [
        (doc_id, "### ".join(generate_text(doc_id, 60).split()), "plain")
        for doc_id in range(200, 215)
    ]
    + [(215, None, None), (216, "", "plain")],
    "language_id": [
        (300, generate_text(300, 80, ("да", "ре", "ми", "жо", "щу", "ка", "ло")), None)
    ],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (400, CLEAN_ROWS[1][1], "plain"),
        (401, CLEAN_ROWS[99][1] + " Taren.", "plain"),
    ],
    "benchmark_decontamination": [
        (
            500,
            f"{generate_text(500, 90)} {BENCHMARK_ITEM[:70]}x{BENCHMARK_ITEM[72:]}",
            "plain",
        )
    ],
}
ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_each_stage_drops_only_expected_rows(spark, folder, tmp_path):
    documents_df = with_conflicting_columns(
        table(spark, ROWS, DOCUMENT_SCHEMA), "keep", "score", "contaminated"
    )
    columns = documents_df.columns
    expected = list(ROWS)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(DROPPED_ROWS_BY_STAGE)
    for name, stage in filter_stages:
        stage(spark, documents_df, folder).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        for row in DROPPED_ROWS_BY_STAGE[name]:
            expected.remove(row)
        actual = records(documents_df)
        assert sorted(str(row["doc_id"]) for row in actual) == sorted(
            str(row[0]) for row in expected
        ), name
        assert documents_df.columns == columns
        assert_conflicting_columns_preserved(actual)
    assert {
        piece.doc_id for piece in packing_stage(spark, documents_df, folder).collect()
    } == {row[0] for row in CLEAN_ROWS}


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_language_stage_without_labels_keeps_all_texts_with_letters(spark, folder):
    documents_df = table(
        spark, [(1, "words", None), (2, "12", None), (3, None, None)], DOCUMENT_SCHEMA
    )
    filtered_df = dict(corpus_pipeline.STAGES)["language_id"](
        spark, documents_df, folder
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
