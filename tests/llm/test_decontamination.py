"""Test contamination detection against a reference edit distance. Items and their corrupted copies are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ebbwatch.llm import decontamination
from ebbwatch.llm.decontamination import (
    ItemIndex,
    detect_contamination,
    substring_distance,
)
from ebbwatch.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, records

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_char != text_char),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "ɡ"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_myers_matches_reference_edit_distance():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(min_length, 90)))
            for min_length in (1, 0)
        )
        assert substring_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_search_finds_all_matches_within_error_rate(error_rate):
    def normalize(text):
        return re.sub(r"\W+", " ", text.lower())

    rng = random.Random(error_rate)
    items = [generate_text(key, rng.randint(5, 14)) for key in range(5)] + ["ab " * 12]
    texts = [
        generate_text(rng.random(), rng.randint(0, 3))
        + apply_random_edits(item, rng.randint(0, int(2 * error_rate * len(item))), rng)
        for item in items * 12
    ]
    expected = []
    for text in texts:
        distances = {
            key: reference_edit_distance(normalize(item).strip(), normalize(text))
            for key, item in enumerate(items)
        }
        matches = {
            key: edits
            for key, edits in distances.items()
            if edits <= error_rate * len(normalize(items[key]).strip())
        }
        expected.append((list(matches), min(matches.values(), default=None)))
    index = ItemIndex(pa.table({"id": range(len(items)), "text": items}), error_rate, 1)
    ids, distances = index.search(pa.array(texts))
    assert list(zip(map(sorted, ids), distances)) == expected


def test_search_does_not_match_across_document_boundaries():
    item = generate_text(1, 30)
    index = ItemIndex(pa.table({"id": [1], "text": [item]}), 0.1, 20)
    assert index.search(pa.array([item[:90], None, "", item[90:]])) == (
        [[]] * 4,
        [None] * 4,
    )


@pytest.mark.parametrize("bytes_per_pass", [400, 2**20])
def test_handles_edge_case_documents_and_items(spark, bytes_per_pass):
    first = generate_text("first", 30)
    second = generate_text("second", 30)
    items = [
        (2, first),
        (2, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    leaks = [
        (1, generate_text(1, 80_000) + first.upper().replace(" ", "\n- ")),
        (2, f"{second[:50]}qq{second[50:]}"),
    ] * 2
    documents = with_conflicting_columns(
        table(spark, edge_case_documents() + leaks), "item_ids"
    )
    result = records(
        detect_contamination(
            documents, table(spark, items, ITEM_SCHEMA), bytes_per_pass=bytes_per_pass
        )
    )
    expected_clean = [(key, False, (), None) for key, _ in edge_case_documents()]
    actual = [
        (
            row["doc_id"],
            row["contaminated"],
            tuple(row["item_ids"]),
            row["edit_distance"],
        )
        for row in result
    ]
    assert Counter(actual) == Counter(
        expected_clean + [(1, True, (1, 2), 0), (2, True, (None,), 2)] * 2
    )
    assert_conflicting_columns_preserved(result)


def test_additional_passes_store_only_matching_rows(spark, monkeypatch):
    stored_dfs = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    items = [(key, generate_text(f"item {key}", 20)) for key in range(8)]
    texts = [
        " ".join(text for _, text in items),
        *(generate_text(seed, 50) for seed in range(40)),
    ]
    result = detect_contamination(
        table(spark, enumerate(texts)),
        table(spark, items, ITEM_SCHEMA),
        bytes_per_pass=500,
    )
    assert [
        (row.doc_id, row.item_ids) for row in result.filter("contaminated").collect()
    ] == [(0, list(range(8)))]
    assert max(df.count() for df in stored_dfs) == 1


def test_empty_tables(spark):
    assert (
        detect_contamination(
            table(spark, []), table(spark, [(1, generate_text(1, 30))], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not detect_contamination(
            table(spark, [(1, "text")]), table(spark, [], ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_benchmark_leaks_finds_exact_matches_without_shuffle(spark, data_dir):
    result = benchmark_leaks(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark").collect()
    assert "Exchange" not in physical_plan(result)
    expected = {
        row.doc_id: [
            item.item_id for item in items if item.text.upper() in row.text.upper()
        ]
        for row in read_table(spark, data_dir, "documents").collect()
    }
    assert {row.doc_id: row.item_ids for row in result.collect()} == expected
    assert any(expected.values())
