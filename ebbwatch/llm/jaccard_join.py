"""Exact similarity self-join of documents, using the Jaccard distance between their shingle sets.

Jaccard distance satisfies the triangle inequality. Pivots partition a region into Voronoi cells, and a set's
*home* cell is that of its nearest pivot. Any set within distance r of it is at most 2r farther from that pivot
than from its own, so every set in this window is also replicated to the cell. Cells are split recursively, first
by Spark until they fit in a task and then within the task, until every set has been a pivot. Each set is
therefore compared with all its candidates once, in its home cell.

Unrelated texts are at distance 1 from every pivot and would fall in every window. The initial regions therefore
come from `shingle_sets.find_neighbourhoods`, which separates such texts without losing any links.

Pivots cannot split a dense cluster of near-duplicates either. However, all sets within r/2 of one centre are
pairwise linked, so this *core* is resolved with one comparison per set and is only joined with sets outside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.arrays import (
    from_binary_array,
    mix64,
    offsets_to_segment_ids,
    segment_reduce,
)
from ebbwatch.llm.components import (
    LINK_RESULTS_SCHEMA,
    build_core_link_results,
    cut_into_tiles,
    build_link_results,
    assign_components,
    in_one_tile,
    largest_component_mask,
)
from ebbwatch.llm.frames import (
    ROW_BYTES,
    column,
    compute_digest,
    map_cogroups,
    map_groups,
    nest_columns,
    unnest_columns,
)
from ebbwatch.llm.shingle_sets import build_set_nodes, find_neighbourhoods
from ebbwatch.llm.words import WORD_PATTERN
from ebbwatch.operators.columns import content_hash
from ebbwatch.operators.joins import lookup_join
from ebbwatch.session import stored

_ASSIGNMENT_COLUMNS = ["region", "node", "home", "weight"]
_CELLS_SCHEMA = (
    "region string, node long, copies long, weight long, load long,"
    " cell int, home boolean, nearest boolean, core boolean"
)
# Tolerance added to the radius so that rounding errors cannot narrow a window.
_EPSILON = 1e-9
# A split is only accepted if it reduces a region's comparisons to this fraction or less.
_MAX_SPLIT_RATIO = 0.75


@dataclass(frozen=True)
class JoinSettings:
    shingle_words: int = 5
    threshold: float = 0.8
    pivots: int = 8
    # Approximate per-task limits on sets and shingles. Neither affects the result.
    task_sets: int = 2048
    task_shingles: int = 2**20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.pivots < 2:
            raise ValueError(
                "Give a threshold above 0 and up to 1, shingles of a word or more, and several pivots"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def radius(self) -> float:
        return 1 - float(self.fraction) + _EPSILON

    def links(
        self, intersection: np.ndarray, union: np.ndarray, steps: int = 1
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard distance, multiplied by `steps`, is at most 1 - threshold."""
        threshold = self.fraction
        return steps * (union - intersection) * threshold.denominator <= union * (
            threshold.denominator - threshold.numerator
        )


def cluster_similar_documents(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer key, `n_shingles`, `component_id` and `n_links`, dropping all other columns.

    Two rows are linked if the Jaccard similarity of their word shingle sets is at or above the threshold.
    Shingles are compared by 64-bit hash. `component_id` is the smallest key in the row's connected component.

    Texts are never truncated. A text shorter than one shingle is treated as a single shingle, and a text that is
    null or has no words has no links. Duplicate rows are linked to each other. Rows with null or duplicate keys
    are linked by text as usual; a component whose keys are all null gets a null `component_id`.
    Empty input produces empty output.
    """
    members, clusters = _cluster_texts(documents, settings, key, text, count_links=True)
    return lookup_join(members.drop("bytes"), clusters, ["digest"]).select(
        col("id").alias(key),
        zeroifnull("n_shingles").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_similar_documents`.

    The row with the smallest key is kept, with nulls ordered last, and duplicate rows are reduced to one.
    Rows without words belong to no cluster and are all kept.
    """
    _, clusters = _cluster_texts(documents, settings, key, text, count_links=False)
    rows = nest_columns(
        documents,
        digest=_digest(text),
        id=column(key),
        content=content_hash(documents.drop(text)),
    )
    # Spark also applies the rank limit before the shuffle, so heavily duplicated texts do not cause skew.
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(col("id").asc_nulls_last(), "content")
    )
    first_per_digest = rows.withColumn("rank", rank).filter("rank = 1")
    deduplicated = first_per_digest.join(
        clusters.filter("leads"), "digest", "left_semi"
    )
    return unnest_columns(deduplicated, []).union(documents.filter(~_has_words(text)))


def _has_words(text: str) -> Column:
    return coalesce(column(text).rlike(WORD_PATTERN), lit(False))


def _digest(text: str) -> Column:
    return when(_has_words(text), compute_digest(column(text)))


def _cluster_texts(
    documents: DataFrame, settings: JoinSettings, key: str, text: str, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text digest and each digest's cluster, including `n_links` if `count_links` is set."""
    texts = documents.select(
        column(key).cast("long"), _digest(text), column(text)
    ).toDF("id", "digest", "text")
    members = stored(
        texts.select("id", "digest", (octet_length("text") + ROW_BYTES).alias("bytes"))
    )
    total_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    sets = build_set_nodes(
        texts.filter(_has_words("text")),
        total_bytes,
        settings.shingle_words,
        settings.fraction,
    )

    node_shingles = sets.filter("length(shingles) > 0").select(
        "node", "copies", "shingles"
    )
    min_weight = settings.task_shingles // settings.task_sets
    max_weight = settings.task_shingles // 2
    weights = sets.select(
        "node",
        least(greatest("n_shingles", lit(min_weight)), lit(max_weight)).alias("weight"),
    )
    regions = find_neighbourhoods(sets).selectExpr(
        "CAST(root AS STRING) AS region", "node", "true AS home"
    )
    assignments = stored(regions.join(weights, "node").select(_ASSIGNMENT_COLUMNS))
    tiles, core_results = _split_oversized_regions(
        assignments, node_shingles, settings, count_links
    )
    link_results = map_groups(
        tiles.join(node_shingles, "node"),
        ["region", "tile"],
        LINK_RESULTS_SCHEMA,
        partial(_join_region, settings=settings),
    )
    link_results = stored(reduce(DataFrame.union, core_results, link_results))
    clusters = assign_components(
        sets.select("node", "digest", "first_id", "copies", "n_shingles"), link_results
    )
    return members, clusters if count_links else clusters.drop("n_links")


def _split_oversized_regions(
    assignments: DataFrame,
    node_shingles: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split oversized regions into Voronoi cells, falling back to tiles for regions that are too dense.

    Returns the assignments for all tiles and the link results for the cores of the dense regions.
    """
    tiles, core_results = [], []
    while True:
        loads = assignments.groupBy("region").agg(F.sum("weight").alias("load"))
        loads = stored(loads.filter(col("load") > settings.task_shingles))
        if loads.isEmpty():
            return (
                reduce(DataFrame.unionByName, tiles, in_one_tile(assignments)),
                core_results,
            )
        assignments = lookup_join(assignments, loads, ["region"])
        tiles.append(in_one_tile(assignments.filter("load IS NULL").drop("load")))
        cells = stored(
            _assign_voronoi_cells(
                assignments.filter("load IS NOT NULL"),
                node_shingles,
                settings,
                count_links,
            )
        )
        load_shares = cells.groupBy("region", "cell").agg(
            F.sum(col("weight") / col("load")).alias("share")
        )
        splittable = load_shares.groupBy("region").agg(
            F.sum(col("share") ** 2).alias("work")
        )
        splittable = stored(
            splittable.filter(col("work") <= _MAX_SPLIT_RATIO).select("region")
        )

        dense = stored(
            lookup_join(cells.filter("nearest"), splittable, ["region"], "left_anti")
        )
        if not dense.isEmpty():
            tiles.append(
                cut_into_tiles(
                    dense.select(*_ASSIGNMENT_COLUMNS, "core"),
                    ["region"],
                    settings.task_shingles,
                )
            )
            core_results.append(
                build_core_link_results(dense.filter("core"), ["region"])
            )
        subregions = lookup_join(cells, splittable, ["region"], "left_semi")
        assignments = subregions.withColumn(
            "region", concat_ws("/", "region", "cell")
        ).select(_ASSIGNMENT_COLUMNS)


def _assign_voronoi_cells(
    assignments: DataFrame,
    node_shingles: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Replicate each assignment to every cell whose window contains it.

    Each region is processed in hash buckets, and every bucket receives all of the region's pivots.
    """
    num_parts = ceil(col("load") / settings.task_shingles)
    hash_rank = row_number().over(
        Window.partitionBy("region").orderBy(xxhash64("region", "node"), "node")
    )
    pivots = (
        assignments.filter("home")
        .withColumn("cell", hash_rank)
        .filter(col("cell") <= settings.pivots)
        .join(node_shingles, "node")
    )
    pivots = pivots.select(
        "region",
        "cell",
        "shingles",
        explode(sequence(lit(0), num_parts - 1)).alias("part"),
    )
    members = assignments.join(node_shingles, "node").withColumn(
        "part", pmod(xxhash64("node"), num_parts)
    )
    assign_cells = partial(
        _assign_members_to_cells, settings=settings, count_links=count_links
    )
    return map_cogroups(
        members, stored(pivots), ["region", "part"], _CELLS_SCHEMA, assign_cells
    )


class ShingleBitMatrix:
    """Bit matrix with one row per set and one bit per shingle that occurs in more than one set."""

    def __init__(self, shingle_sets: pa.ChunkedArray):
        shingles, offsets = from_binary_array(shingle_sets, np.uint64)
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        bit_index = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        self.sizes = np.diff(offsets)
        self._bits = np.zeros(
            (len(self.sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        word_index = offsets_to_segment_ids(offsets)[is_shared] * self._bits.shape[
            1
        ] + (bit_index >> 6)
        np.add.at(
            self._bits.ravel(),
            word_index,
            np.uint64(1) << (bit_index & 63).astype(np.uint64),
        )

    def compare(
        self, pivots: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes, with one row per pivot."""
        rows = self._bits[others]
        intersection = np.stack(
            [
                np.bitwise_count(rows & self._bits[pivot]).sum(axis=1, dtype=np.int64)
                for pivot in pivots
            ]
        )
        intersection = np.where(
            pivots[:, None] == others, self.sizes[others], intersection
        )
        return (
            intersection,
            self.sizes[pivots, None] + self.sizes[others] - intersection,
        )

    def distances(self, pivots: np.ndarray, others: np.ndarray) -> np.ndarray:
        return 1 - np.divide(*self.compare(pivots, others))


def _in_windows(distances: np.ndarray, radius: float) -> np.ndarray:
    return distances <= distances.min(axis=0) + 2 * radius


def _assign_members_to_cells(
    members: pa.Table, pivots: pa.Table, settings: JoinSettings, count_links: bool
) -> tuple:
    """Assign a batch of region members to cells, and flag those in the core of the largest pivot cluster.

    When links are not counted, the core only needs to be connected, so it includes every set linked to those pivots.
    """
    pivots = pivots.sort_by("cell")["shingles"]
    matrix = ShingleBitMatrix(
        pa.chunked_array(pivots.chunks + members["shingles"].chunks)
    )
    pivot_ids = np.arange(len(pivots))
    pivot_overlaps = matrix.compare(pivot_ids, pivot_ids)
    member_overlaps = matrix.compare(pivot_ids, len(pivots) + np.arange(len(members)))
    in_largest_cluster = largest_component_mask(settings.links(*pivot_overlaps))
    if count_links:
        is_core = settings.links(
            *_compare_with_consensus(
                pivots.filter(in_largest_cluster), members["shingles"]
            ),
            steps=2,
        )
    else:
        is_core = settings.links(*member_overlaps)[in_largest_cluster].any(axis=0)

    # Different texts can have the same shingle set. Skip duplicate pivots, whose cells would have no home sets.
    is_first_occurrence = np.equal(*pivot_overlaps).argmax(axis=1) == pivot_ids
    distances = 1 - np.divide(*member_overlaps)
    cell, member = np.nonzero(
        _in_windows(distances, settings.radius) & is_first_occurrence[:, None]
    )
    is_nearest = cell == distances.argmin(axis=0)[member]
    passthrough_columns = (
        members.select(["region", "node", "copies", "weight", "load"])
        .take(member)
        .columns
    )
    return (
        *passthrough_columns,
        cell,
        members["home"].to_numpy()[member] & is_nearest,
        is_nearest,
        is_core[member],
    )


def _compare_with_consensus(
    reference_sets: pa.ChunkedArray, shingle_sets: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's intersection and union sizes with the shingles found in a majority of `reference_sets`."""
    unique_shingles, counts = np.unique(
        from_binary_array(reference_sets, np.uint64)[0], return_counts=True
    )
    consensus = unique_shingles[2 * counts > len(reference_sets)]
    shingles, offsets = from_binary_array(shingle_sets, np.uint64)
    intersection = segment_reduce(np.isin(shingles, consensus), offsets).astype(
        np.int64
    )
    return intersection, len(consensus) + np.diff(offsets) - intersection


def _join_region(region: pa.Table, settings: JoinSettings) -> tuple:
    """Find the links of a region's home sets. Each pivot's distances give its links and partition the remaining sets."""
    matrix = ShingleBitMatrix(region["shingles"])
    nodes = region["node"].to_numpy()
    hash_order = np.argsort(mix64(nodes))
    pending = [
        (
            hash_order[region["home"].to_numpy()[hash_order]],
            np.flatnonzero(region["partner"].to_numpy()),
        )
    ]
    links = [np.empty((2, 0), np.int32)]
    while pending:
        home_sets, candidates = pending.pop()
        if not len(home_sets) or not len(candidates):
            continue
        pivots = home_sets[: settings.pivots]
        home_sets = home_sets[settings.pivots :]
        intersection, union = matrix.compare(pivots, candidates)
        pivot, candidate = np.nonzero(
            settings.links(intersection, union) & (pivots[:, None] != candidates)
        )
        links.append(np.stack([pivots[pivot], candidates[candidate]]).astype(np.int32))
        if len(home_sets):
            pending += _split_into_cells(
                home_sets,
                matrix.distances(pivots, home_sets),
                candidates,
                1 - intersection / union,
                settings.radius,
            )
    return build_link_results(
        nodes, region["copies"].to_numpy(), *np.concatenate(links, axis=1)
    )


def _split_into_cells(
    home_sets: np.ndarray,
    home_distances: np.ndarray,
    candidates: np.ndarray,
    candidate_distances: np.ndarray,
    radius: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the home sets and candidates of each Voronoi cell.

    A cell containing most of the home sets is split further into an inner and an outer shell.
    """
    nearest_pivot = home_distances.argmin(axis=0)
    in_window = _in_windows(candidate_distances, radius)
    cells = []
    for pivot in np.unique(nearest_pivot):
        cell_members = np.flatnonzero(nearest_pivot == pivot)
        by_distance = cell_members[np.argsort(home_distances[pivot, cell_members])]
        for shell in np.array_split(
            by_distance,
            (
                2
                if len(cell_members) > max(len(home_sets) / 2, len(home_distances))
                else 1
            ),
        ):
            min_distance, max_distance = home_distances[pivot, shell[[0, -1]]]
            in_range = (candidate_distances[pivot] >= min_distance - radius) & (
                candidate_distances[pivot] <= max_distance + radius
            )
            cells.append(
                (home_sets[np.sort(shell)], candidates[in_window[pivot] & in_range])
            )
    return cells
