"""Cluster duplicates by finding the connected components of a similarity graph.

Identical items share one *node*. Nodes are compared in tasks of bounded size, each of which emits a
spanning forest and link counts, so no step materializes all pairs in a group. Nodes already known
to be linked form a *core*, and comparisons between them are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    concat,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbwatch.llm.frames import map_batches
from ebbwatch.operators.joins import lookup_join
from ebbwatch.session import stored

EDGES_PER_TASK = 250_000
LINK_RESULTS_SCHEMA = "node long, root long, n_links long"


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node in its component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def largest_component_mask(adjacency: np.ndarray) -> np.ndarray:
    """Return a node mask for the largest component of an adjacency matrix. Ties go to the first component."""
    roots = find_component_roots(len(adjacency), *np.nonzero(adjacency))
    return roots == np.bincount(roots).argmax()


def build_link_results(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Summarize one task's links as `LINK_RESULTS_SCHEMA` columns.

    Each link counts toward its left node, once per copy of its right node.
    """
    roots = find_component_roots(len(nodes), left, right)
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    is_linked = (link_counts > 0) | (roots != np.arange(len(nodes)))
    return nodes[is_linked], nodes[roots[is_linked]], link_counts[is_linked]


def build_core_link_results(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the links within each core as `LINK_RESULTS_SCHEMA` rows.

    Expects materialized `members` (keys, node, copies, home). Links are counted only where `home` is true.
    """
    cores = stored(
        members.groupBy(*keys).agg(
            F.min("node").alias("root"), F.sum("copies").alias("items")
        )
    )
    return lookup_join(members, cores, keys).selectExpr(
        "node", "root", "IF(home, items - copies, 0) AS n_links"
    )


def in_one_tile(members: DataFrame) -> DataFrame:
    """Assign a single tile to groups that fit in one task, matching the output schema of `cut_into_tiles`."""
    return members.withColumns({"tile": lit(0).cast("long"), "partner": lit(True)})


def cut_into_tiles(members: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Partition groups of members (keys, node, weight, home, core, ...) into tiles of weight up to about `capacity`.

    Each `home` member is paired with every member of its group, flagged as `partner`, in exactly one `tile`, unless
    both are in the core. The cost per group therefore scales with its size times its number of non-core members.
    """
    non_core_side = "struct(0 AS side, home AND NOT core AS home, true AS partner)"
    core_side = "struct(1 AS side, home AND core AS home, NOT core AS partner)"
    passthrough_cols = members.drop("home", "core").columns
    sides = members.selectExpr(
        *passthrough_cols, f"inline(array({non_core_side}, {core_side}))"
    )

    def count_blocks(role: str) -> Column:
        return ceil(2 * F.sum(when(F.col(role), F.col("weight"))) / capacity)

    def list_block_ids(count_col: str, role: str) -> Column:
        return when(F.col(role), sequence(lit(0), F.col(count_col) - 1)).otherwise(
            array()
        )

    def assign_tile(
        row: Column, col: Column, is_home: Column, is_partner: bool
    ) -> Column:
        tile = 2 * (row * F.col("places") + col) + F.col("side")
        return struct(
            tile.alias("tile"), is_home.alias("home"), lit(is_partner).alias("partner")
        )

    grids = sides.groupBy(*keys, "side").agg(
        count_blocks("home").alias("rows"), count_blocks("partner").alias("places")
    )
    sides = lookup_join(
        sides, stored(grids.dropna(subset=["rows", "places"])), [*keys, "side"], "inner"
    )
    node_row, node_col = (
        pmod(xxhash64("node"), count_col) for count_col in ("rows", "places")
    )
    partner_tiles = transform(
        list_block_ids("rows", "partner"),
        lambda row: assign_tile(row, node_col, F.col("home") & (row == node_row), True),
    )
    remaining_cols = F.filter(
        list_block_ids("places", "home"),
        lambda col: ~F.col("partner") | (col != node_col),
    )
    home_tiles = transform(
        remaining_cols, lambda col: assign_tile(node_row, col, lit(True), False)
    )
    return sides.select(*passthrough_cols, inline(concat(partner_tiles, home_tiles)))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node in `edges` (node, root) to the smallest node in its component, omitting self-mappings.

    Each iteration contracts edges within partitions, then redirects every edge to its root's parent (pointer
    jumping). Edges are partitioned by node, so a large component stays distributed across tasks.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = stored(edges.filter("node != root").select(*endpoints).distinct())
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return stored(_contract_edges(edges.coalesce(1)))
    edges = _contract_edges(edges.repartition(num_partitions, "node", "root"))
    while True:
        forest = stored(_contract_edges(edges.repartition(num_partitions, "node")))
        has_multiple_roots = F.min("root") != F.max("root")
        parents = stored(
            forest.groupBy("node").agg(
                F.min("root").alias("root"), has_multiple_roots.alias("forked")
            )
        )
        ancestors = stored(
            lookup_join(
                forest, parents.selectExpr("node AS root", "root AS above"), ["root"]
            )
        )
        if (
            parents.filter("forked").isEmpty()
            and ancestors.filter("above IS NOT NULL").isEmpty()
        ):
            return parents.drop("forked")
        edges = ancestors.selectExpr("node", "coalesce(above, root) AS root")


def assign_components(nodes: DataFrame, link_results: DataFrame) -> DataFrame:
    """Assign nodes (node, digest, copies, first_id, ...) to components using materialized link results.

    `n_links` is the number of items linked to one copy of the node, including its other copies. `component_id`
    is the smallest id in the component, and `leads` flags the single representative node with that id.
    """
    link_counts = link_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.join(link_counts, "node", "left").join(
        connected_components(link_results), "node", "left"
    )
    with_roots = stored(joined.withColumn("root", coalesce("root", "node")))
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    representatives = (
        with_roots.filter("n_links IS NOT NULL")
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    representatives = stored(
        representatives.selectExpr(
            "root", "first.first_id AS component_id", "first.digest AS leader"
        )
    )
    component_cols = {
        "n_links": expr("coalesce(n_links, 0) + copies - 1"),
        "component_id": coalesce("component_id", "first_id"),
        "leads": expr("coalesce(leader = digest, true)"),
    }
    with_components = lookup_join(with_roots, representatives, ["root"]).withColumns(
        component_cols
    )
    return stored(with_components.drop("node", "root", "copies", "first_id", "leader"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return map_batches(edges, "node long, root long", _build_star_edges)


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield nodes[nodes != roots], roots[nodes != roots]
