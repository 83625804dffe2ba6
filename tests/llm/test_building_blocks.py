"""Test tokenization, Markov chain algorithms and connected components against plain Python references."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    spark_partition_id,
    when,
)

from ebbwatch.llm.arrays import lengths_to_offsets, to_list_array
from ebbwatch.llm.chains import TimeMajorOrder, forward, forward_backward, viterbi
from ebbwatch.llm.components import connected_components, cut_into_tiles
from ebbwatch.llm.descent import nesterov_descent
from ebbwatch.llm.frames import add_text_columns, repartition_evenly
from ebbwatch.llm.shingle_sets import compute_shingle_sets
from ebbwatch.llm.words import WORD_PATTERN, hash_strings, split_words
from tests.llm.corpus import brute_force_components, table, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \t\n\x0b\x1c\xa0字", max_size=30),
    min_size=1,
    max_size=6,
)
NO_DEADLINE = settings(deadline=None, database=None)


@NO_DEADLINE
@given(TEXTS)
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert to_list_array(words.strings, words.offsets).to_pylist() == [
        re.findall(WORD_PATTERN, text or "") for text in texts
    ]


@NO_DEADLINE
@given(st.sets(st.text("ab\x00", max_size=20)))
def test_distinct_strings_have_distinct_hashes(strings):
    hashes = hash_strings(pa.array([*strings, *strings], pa.string())).tolist()
    assert len(set(hashes)) == len(strings)
    assert hashes[: len(strings)] == hashes[len(strings) :]


@NO_DEADLINE
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    reference = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    hashed = list(
        map(
            set,
            to_list_array(
                *compute_shingle_sets(pa.array(texts, pa.string()), width)
            ).to_pylist(),
        )
    )
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_forward_and_backward_sum_over_all_paths():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([3, 0, 5, 1, 5]))
    weights = rng.random((offsets[-1], 3))
    start = rng.random(3)
    transitions = rng.random((3, 3))
    order = TimeMajorOrder(offsets)
    scales = order.restore(forward(order, weights[order.position], start, transitions))
    posteriors, transition_counts = forward_backward(
        order, weights[order.position], start, transitions
    )

    expected_posteriors = np.zeros_like(weights)
    expected_counts = np.zeros((3, 3))
    for positions in (
        np.arange(*bounds)
        for bounds in itertools.pairwise(offsets)
        if bounds[0] < bounds[1]
    ):
        paths = {
            path: start[path[0]]
            * weights[positions, path].prod()
            * transitions[path[:-1], path[1:]].prod()
            for path in itertools.product(range(3), repeat=len(positions))
        }
        total = sum(paths.values())
        assert scales[positions].prod() == pytest.approx(total)
        for path, weight in paths.items():
            expected_posteriors[positions, path] += weight / total
            for transition in itertools.pairwise(path):
                expected_counts[transition] += weight / total
    assert order.restore(posteriors) == pytest.approx(expected_posteriors)
    assert transition_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("penalty", [0, 0.7, 50])
def test_viterbi_finds_highest_scoring_path(penalty):
    offsets = lengths_to_offsets(np.array([6, 0, 1, 4, 6]))
    scores = np.random.default_rng(1).normal(size=(3, offsets[-1]))
    order = TimeMajorOrder(offsets)
    scores[0, ::5] = -math.inf
    labels = viterbi(order, scores[:, order.position], penalty)
    for start, end in itertools.pairwise(offsets):
        path_scores = {
            path: scores[list(path), range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in itertools.product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_nesterov_descent_converges_with_excessive_learning_rate():
    curvatures = np.array([30.0, 3.0, 0.3])
    optimum = np.array([1.0, -2.0, 3.0])
    assert nesterov_descent(
        lambda x: curvatures * (x - optimum), np.zeros(3), 6.0, 150
    ) == pytest.approx(optimum, abs=1e-3)


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_path_and_star_graphs(spark, edges_per_task):
    path = random.Random(2).sample(range(60), 60)
    edges = {
        *itertools.pairwise(path),
        *((149, leaf) for leaf in range(70, 149)),
        (61, 62),
        (62, 61),
        (65, 65),
    }
    actual = dict(
        connected_components(
            table(spark, edges, "node long, root long"), edges_per_task
        ).collect()
    )
    expected = brute_force_components(
        range(150), lambda i, j: (i, j) in edges or (j, i) in edges
    )
    assert actual == {
        node: root for node, (root, _) in enumerate(expected) if node != root
    }


def test_add_text_columns_keeps_rows_aligned_and_replaces_invalid_utf8(spark):
    df = spark.range(50, numPartitions=1).selectExpr(
        "id", "repeat(CAST(x'41ff' AS STRING), id % 7) AS text"
    )
    result = add_text_columns(
        df, "text", "copy string", lambda texts: [texts.to_pylist()], slice_bytes=200
    )
    assert dict(result.select("id", "copy").collect()) == {
        row_id: "A�" * (row_id % 7) for row_id in range(50)
    }


@pytest.mark.parametrize(
    "groups, per_task", [(3, [1] * 3), (24, [3] * 8), (320, [32] * 10)]
)
def test_repartition_evenly_balances_and_caps_groups_per_task(spark, groups, per_task):
    df = repartition_evenly(
        spark.range(2 * groups).selectExpr(f"int(id % {groups}) AS key"), "key", groups
    )
    assert [
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(count_distinct("key")).collect()
    ] == per_task


def test_tiles_cover_each_candidate_pair_once_excluding_core_pairs(spark):
    rng = random.Random(9)
    fractions = {
        "no core": (1, 0),
        "mixed": (0.6, 0.7),
        "all core": (1, 1),
        "no home": (0, 0.5),
    }
    members = [
        (group, node, 1, rng.random() < home_fraction, rng.random() < core_fraction)
        for group, (home_fraction, core_fraction) in fractions.items()
        for node in range(80)
    ]
    df = table(
        spark,
        members,
        "name string, node long, weight long, home boolean, core boolean",
    )
    role_aggs = (
        collect_list(when(col(role), col("node"))) for role in ("home", "partner")
    )
    tiles = (
        cut_into_tiles(df, ["name"], capacity=30)
        .groupBy("name", "tile")
        .agg(*role_aggs)
        .collect()
    )
    actual = [
        (group, *pair)
        for group, _, homes, partners in tiles
        for pair in itertools.product(homes, partners)
    ]
    expected = [
        (group, node, partner)
        for (group, node, _, is_home, is_core), (
            partner_group,
            partner,
            _,
            _,
            partner_is_core,
        ) in itertools.product(members, members)
        if group == partner_group and is_home and not (is_core and partner_is_core)
    ]
    assert sorted(actual) == sorted(expected)
    assert max(len({*homes, *partners}) for _, _, homes, partners in tiles) < 1.5 * 30
