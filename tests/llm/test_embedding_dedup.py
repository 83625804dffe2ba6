"""Tests for embedding near-duplicate detection, checked against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from ebbwatch.llm import embedding_dedup
from ebbwatch.llm.embedding_dedup import (
    CrossPolytopeIndex,
    hadamard_transform,
    max_hamming_distance,
    cluster_similar_vectors,
)
from tests.llm.corpus import (
    count_comparisons,
    brute_force_components,
    table,
    spy_on,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hadamard_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & col).bit_count() / 4 for col in range(16)] for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("corpus_size, length", [(100, 20), (10**6, 64), (10**9, 200)])
def test_index_finds_pairs_at_threshold_for_any_corpus_size(corpus_size, length):
    rng = np.random.default_rng(5)
    index = CrossPolytopeIndex.sized_for(corpus_size, 0.93, 0.99)
    vectors = normalize_vectors(rng.normal(size=(400, length)))
    buckets = index.buckets(vectors)
    neighbor_buckets = index.buckets(make_vectors_at_cosine(vectors, 0.93, rng))
    assert (
        (buckets == neighbor_buckets[..., :1]) | (neighbor_buckets == buckets[..., :1])
    ).any(axis=(1, 2)).mean() > 0.96
    assert (buckets[1:] == buckets[:-1, :, :1]).any(axis=(1, 2)).mean() < 0.02


@pytest.mark.parametrize("length", [3, 64, 200])
def test_hamming_filter_keeps_pairs_at_threshold_and_rejects_dissimilar_pairs(length):
    rng = np.random.default_rng(6)
    index = CrossPolytopeIndex(hashes=2, tables=1)
    vectors = normalize_vectors(rng.normal(size=(20_000, length)))

    def pass_rate(cosine):
        differing_bits = index.signs(vectors) ^ index.signs(
            make_vectors_at_cosine(vectors, cosine, rng)
        )
        return (
            np.bitwise_count(differing_bits.view(np.uint64))
            <= max_hamming_distance(0.93)
        ).mean()

    assert pass_rate(0.93) > 0.999
    assert pass_rate(0.2) < 0.03


def test_few_vectors_are_shuffled_for_dissimilar_or_repeated_candidate_pairs(
    spark, monkeypatch
):
    captured_dfs = spy_on(monkeypatch, embedding_dedup, "in_one_tile")
    rng = np.random.default_rng(7)
    base_vectors = normalize_vectors(rng.normal(size=(900, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:100], 0.9999, rng)]
    )
    embeddings_df = table(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    assert [
        row.n_links for row in sorted(cluster_similar_vectors(embeddings_df).collect())
    ] == [1] * 100 + [0] * 800 + [1] * 100
    assert captured_dfs[0].count() < len(vectors)


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:200], 0.9301, rng),
            make_vectors_at_cosine(base_vectors[200:], 0.9299, rng),
        ]
    )
    embeddings_df = table(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    actual = np.array(
        [
            row.n_links
            for row in sorted(cluster_similar_vectors(embeddings_df).collect())
        ]
    )
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() == 0.97 * 400


def test_counts_each_link_once_with_skewed_buckets_and_edge_case_rows(
    spark, as_if_large
):
    rng = np.random.default_rng(4)
    cluster = make_vectors_at_cosine(
        np.tile(normalize_vectors(rng.normal(size=(1, 64))), (70, 1)), 0.995, rng
    ).tolist()
    valid_rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(cluster, 10)
    ]
    valid_rows += [(5, cluster[0], 0)] * 3 + [
        (None, cluster[1], 1),
        (80, [3.0, 4.0], 0),
        (81, [3e200, 4e200], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None, *cluster[0][1:]],
        [math.nan] * 64,
        [math.inf, *cluster[0][1:]],
    ] * 2
    singleton_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 90)
    ] + [(1, cluster[0], None), (2, cluster[0], None)]

    embeddings_df = with_conflicting_columns(
        table(spark, valid_rows + singleton_rows, EMBEDDING_SCHEMA), "kept", "n_links"
    )
    actual = cluster_similar_vectors(
        embeddings_df, within="label", task_vectors=30
    ).collect()
    blocking_keys = [(label, len(vector)) for _, vector, label in valid_rows]
    components = brute_force_components(
        [row[0] for row in valid_rows],
        lambda i, j: blocking_keys[i] == blocking_keys[j],
    )
    expected = [
        (row[0], n_links, component_id, row[0] == component_id)
        for row, (component_id, n_links) in zip(valid_rows, components)
    ]
    assert Counter(map(tuple, actual)) == Counter(
        expected + [(row[0], 0, row[0], True) for row in singleton_rows]
    )


def test_dense_clusters_get_exact_link_counts_without_all_pairs_comparison(
    spark, monkeypatch
):
    tile_dfs = spy_on(monkeypatch, embedding_dedup, "cut_into_tiles")
    rng = np.random.default_rng(8)
    centres = normalize_vectors(rng.normal(size=(2, 64)))
    cosine_counts = [(0.99, 600), (0.96, 10), (0.94, 10)]
    vectors = np.vstack(
        [
            make_vectors_at_cosine(np.tile(centres, (count, 1)), cosine, rng)
            for cosine, count in cosine_counts
        ]
    )
    vectors = np.vstack([vectors, vectors[:20]])
    embeddings_df = table(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    actual = sorted(
        cluster_similar_vectors(
            embeddings_df, recall=1 - 1e-6, task_vectors=100
        ).collect()
    )
    adjacency = vectors @ vectors.T >= 0.93
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == [
        vec_id % 2 for vec_id in range(len(vectors))
    ]
    assert (
        count_comparisons(tile_dfs[0].filter("table = 0"), "space", "bucket")
        < 0.1 * 2 * 620**2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_similar_vectors(
            table(spark, [], EMBEDDING_SCHEMA), within="label"
        ).collect()
        == []
    )
