"""Near-duplicate vector detection using cross-polytope LSH (Andoni et al., 2015) and exact cosine similarity.

Each hash function rotates a vector with fast Hadamard transforms and returns the nearest signed axis. Several
hashes are combined into the vector's home bucket in each hash table, and the next closest buckets are also probed.
Vectors are shuffled only to buckets that contain other candidates, and large buckets are split into tiles.

In a large corpus, most collisions are false positives. Two vectors differ in the sign of a rotated coordinate with
probability angle / π (Charikar, 2002), so a 64-bit signature prunes candidates before any vector is shuffled.

A large cluster of near-duplicates skews some buckets in every table. Vectors within half the threshold angle of a
centroid are all linked to each other, so this *clique* is verified with one cosine per vector instead of pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    floor,
    forall,
    inline,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.arrays import to_list_array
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
    OutputSchema,
    column,
    compute_digest,
    map_batches,
    map_groups,
)
from ebbwatch.operators.joins import lookup_join
from ebbwatch.session import stored

# Rotated coordinates per hash. Fixed so that the collision probability does not depend on the vector dimension.
AXES = 64
_POLYTOPE_VERTICES = 2 * AXES
_BUCKETS_PER_VECTOR = 16
_VECTOR_BATCH_SIZE = 1024
_TRIAL_PAIRS = 4000
# Allowed false negative rate of the signature filter for pairs at the threshold.
_SIGN_FILTER_MISS_RATE = 1e-4
# Buckets up to this size have their signatures compared with native Spark expressions.
_SMALL_BUCKET_SIZE = 32
# Number of vectors sampled to estimate the centroid of an oversized bucket.
_CENTROID_SAMPLE_SIZE = 64
# Margin added to the clique cosine cutoff so that rounding errors cannot admit extra members.
_EPSILON = 1e-9
_BUCKET_KEYS = ["space", "bucket"]
_CLIQUE_KEYS = ["space", "clique"]
_CENTROIDS_SCHEMA = "space long, clique long, centre array<double>"
_CLIQUE_MEMBERS_SCHEMA = "space long, clique long, node long, copies long"


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size, half = len(columns), len(columns) // 2
    for _ in range(size.bit_length() - 1):
        even = columns[0::2]
        odd = columns[1::2]
        columns = np.empty_like(columns)
        np.add(even, odd, out=columns[:half])
        np.subtract(even, odd, out=columns[half:])
    return columns / math.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    hashes: int
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> CrossPolytopeIndex:
        """Create an index with enough hashes to separate unrelated vectors and tables for `recall` at the threshold."""
        trial_index = cls(
            max(
                2,
                math.ceil(
                    math.log(
                        _BUCKETS_PER_VECTOR * max(num_vectors, 1), _POLYTOPE_VERTICES
                    )
                ),
            ),
            1,
            seed=seed,
        )
        anchors, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, AXES)
        )
        anchors = _l2_normalize(anchors)
        orthogonal = _l2_normalize(
            orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        left = trial_index.buckets(anchors)[:, 0]
        right = trial_index.buckets(neighbours)[:, 0]
        collision_prob = (
            np.count_nonzero(
                _probes_hit_home_bucket(left, right)
                | _probes_hit_home_bucket(right, left)
            )
            + 0.5
        ) / (_TRIAL_PAIRS + 1)
        return replace(
            trial_index, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the home bucket followed by the probe buckets for each unit vector and hash table."""
        columns = _to_padded_columns(vectors)
        return np.stack(
            [self._table_buckets(columns, table).T for table in range(self.tables)],
            axis=1,
        )

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit signature per unit vector: its coordinate signs under a rotation that no table uses."""
        rotated = next(self._rotations(_to_padded_columns(vectors), self.tables))
        return np.packbits(rotated.T < 0).view(np.int64)

    def _rotations(self, columns: np.ndarray, table: int) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([self.seed, table])
        for sign_flips in rng.choice(
            np.float32([-1, 1]), (self.hashes, 3, len(columns), 1)
        ):
            yield reduce(
                lambda rotated, flip: hadamard_transform(rotated * flip),
                sign_flips,
                columns,
            )[:AXES]

    def _table_buckets(self, columns: np.ndarray, table: int) -> np.ndarray:
        home_bucket = table * _POLYTOPE_VERTICES**self.hashes
        probe_offsets = []
        margins = []
        for hash_idx, rotated in enumerate(self._rotations(columns, table)):
            axes = np.argsort(-np.abs(rotated), axis=0)[: self.probes]
            values = np.take_along_axis(rotated, axes, axis=0)
            vertices = (2 * axes + (values < 0)) * _POLYTOPE_VERTICES**hash_idx
            home_bucket = home_bucket + vertices[0]
            probe_offsets.append(vertices[1:] - vertices[0])
            margins.append(np.abs(values[0]) - np.abs(values[1:]))
        closest = np.argsort(np.concatenate(margins), axis=0, kind="stable")[
            : self.probes - 1
        ]
        return np.vstack(
            [
                home_bucket,
                home_bucket
                + np.take_along_axis(np.concatenate(probe_offsets), closest, axis=0),
            ]
        )


def max_hamming_distance(threshold: float) -> int:
    """Return the maximum Hamming distance allowed between the signatures of vectors at this cosine similarity."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = [
        math.comb(AXES, count) * flip_prob**count * (1 - flip_prob) ** (AXES - count)
        for count in range(AXES + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - _SIGN_FILTER_MISS_RATE))


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    embedding: str = "embedding",
    within: str | None = None,
    recall: float = 0.995,
    seed: int = 0,
    task_vectors: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning only each row's integer key, `n_links`, `component_id` and `kept`.

    Two rows are linked if they collide in the index and their double-precision cosine similarity is at least
    `threshold`. Pairs at the threshold are found with a probability of about `recall`, closer pairs more often and
    identical vectors always. `component_id` is the smallest key in the connected component, and that key is `kept`.

    Vectors are compared only if they have the same dimension and the same value in the `within` column. A row has
    no links if that value is null, or if its vector is null, empty or zero, or contains a null or non-finite
    element. Duplicate rows are linked to each other. A row with a null key is linked as usual but is never kept.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "Give a threshold above 0 and up to 1, and a recall between 0 and 1"
        )
    vector = column(embedding)
    scope = column(within) if within else lit(0)
    is_valid = (
        scope.isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    records = vectors.select(
        column(key).cast("long"),
        when(is_valid, compute_digest(scope, vector)),
        xxhash64(scope, F.size(vector)),
        vector,
    ).toDF("id", "digest", "space", "vector")

    dedup_aggs = (
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    nodes = (
        records.filter("digest IS NOT NULL").groupBy("digest", "space").agg(*dedup_aggs)
    )
    max_scope_size = (
        vectors.groupBy(scope.alias("scope")).count().agg(F.max("count")).first()[0]
        or 0
    )
    index = CrossPolytopeIndex.sized_for(max_scope_size, threshold, recall, seed)
    output = OutputSchema(vectors.sparkSession, "buckets array<long>, signs long")
    hash_udf = arrow_udf(
        lambda values: output.batch(*_hash_vectors(values, index)).to_struct_array(),
        output.schema,
    )
    nodes = nodes.withColumns(
        {"hashed": hash_udf("vector"), "node": monotonically_increasing_id()}
    )
    nodes = stored(nodes.select("*", "hashed.*").drop("hashed"))

    link_results = _find_links(nodes, index, threshold, task_vectors)
    components = assign_components(
        nodes.select("node", "digest", "first_id", "copies"), stored(link_results)
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(records.select("id", "digest"), components, ["digest"]).select(
        col("id").alias(key),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("id"), lit(False)).alias("kept"),
    )


def _find_links(
    nodes: DataFrame, index: CrossPolytopeIndex, threshold: float, task_vectors: int
) -> DataFrame:
    """Return link results for all buckets, pruning small buckets and tiling oversized ones around a clique."""
    candidates = _assign_shared_buckets(nodes, index)
    is_oversized = col("size") > task_vectors
    is_small = col("size") <= min(_SMALL_BUCKET_SIZE, task_vectors)
    unsplit = _prune_candidates(candidates.filter(is_small), threshold).unionByName(
        candidates.filter(~is_small & ~is_oversized)
    )
    tiles = in_one_tile(unsplit.drop("signs"))
    candidates = candidates.drop("signs")
    clique_results = []
    if candidates.filter(is_oversized).isEmpty():
        nodes = nodes.withColumn("clique", lit(None).cast("long"))
    else:
        oversized, cliques = _find_cliques(
            candidates.filter(is_oversized), nodes, threshold
        )
        tiles = tiles.unionByName(
            cut_into_tiles(oversized, _BUCKET_KEYS, task_vectors).drop("weight")
        )
        clique_results.append(
            build_core_link_results(cliques.withColumn("home", lit(True)), _CLIQUE_KEYS)
        )
        nodes = nodes.join(cliques.select("node", "clique"), "node", "left")

    tiles = tiles.join(
        nodes.select("node", "copies", "clique", "vector", "buckets"), "node"
    )
    visited_buckets = F.slice("buckets", 1, (col("table") + 1) * index.probes)
    tiles = tiles.withColumn("buckets", visited_buckets).drop("table", "size")
    tile_results = map_groups(
        tiles,
        [*_BUCKET_KEYS, "tile"],
        LINK_RESULTS_SCHEMA,
        partial(_verify_candidate_pairs, index=index, threshold=threshold),
    )
    return reduce(DataFrame.union, clique_results, tile_results)


def _find_cliques(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates in oversized buckets, prepared for tiling, and the members of all cliques.

    A clique's ID is the bucket that provides its centroid. Each node votes for its largest bucket, and each bucket
    takes the most common vote, so that the buckets of one cluster agree on a single clique as their core.
    """

    def max_by_bucket_size(col_name: str) -> Column:
        return max_by(col_name, struct("size", "bucket")).alias("clique")

    votes = candidates.join(
        candidates.groupBy("node").agg(max_by_bucket_size("bucket")), "node"
    )
    bucket_cliques = stored(
        votes.groupBy(*_BUCKET_KEYS).agg(
            mode("clique", deterministic=True).alias("followed")
        )
    )
    candidates = lookup_join(candidates, bucket_cliques, _BUCKET_KEYS)

    sample_rank = row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy(xxhash64("node"), "node")
    )
    sample = candidates.withColumn("draw", sample_rank).filter(
        col("draw") <= _CENTROID_SAMPLE_SIZE
    )
    sample = sample.join(nodes.select("node", "vector"), "node")
    centroids = map_groups(
        sample,
        _BUCKET_KEYS,
        _CENTROIDS_SCHEMA,
        partial(_compute_centroid, threshold=threshold),
    )
    clique_candidates = candidates.groupBy("node").agg(max_by_bucket_size("followed"))
    clique_candidates = clique_candidates.join(
        nodes.select("node", "space", "copies", "vector"), "node"
    )
    assign_members = partial(_assign_to_cliques, threshold=threshold)
    cliques = stored(
        map_batches(
            lookup_join(clique_candidates, stored(centroids), _CLIQUE_KEYS),
            _CLIQUE_MEMBERS_SCHEMA,
            assign_members,
        )
    )

    candidates = candidates.join(cliques.select("node", "clique"), "node", "left")
    tiling_cols = {"core": col("clique").eqNullSafe(col("followed")), "weight": lit(1)}
    return candidates.withColumns(tiling_cols).drop("clique", "followed"), cliques


def _assign_shared_buckets(nodes: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Return materialized node-to-bucket assignments for the buckets that contain a candidate pair."""
    assignments = nodes.select(
        "space", "node", "signs", posexplode("buckets").alias("place", "bucket")
    )
    probe_cols = {
        "home": col("place") % index.probes == 0,
        "table": floor(col("place") / index.probes).cast("int"),
    }
    assignments = assignments.withColumns(probe_cols).drop("place")
    bucket_stats = assignments.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("size"), F.max("home").alias("inhabited")
    )
    return stored(
        lookup_join(
            assignments,
            stored(bucket_stats.filter("size > 1 AND inhabited").drop("inhabited")),
            _BUCKET_KEYS,
            "inner",
        )
    )


def _prune_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Drop candidates with no close signature, then deduplicate buckets with the same members, keeping the first."""
    max_distance = max_hamming_distance(threshold)

    def is_likely_match(left: Column, right: Column) -> Column:
        is_candidate_pair = (left.node != right.node) & (left.home | right.home)
        return is_candidate_pair & (
            bit_count(left.signs.bitwiseXOR(right.signs)) <= max_distance
        )

    members = sort_array(collect_list(struct("node", "home", "signs"))).alias("members")
    matched = F.filter(
        "members",
        lambda left: exists("members", lambda right: is_likely_match(left, right)),
    )
    buckets = (
        candidates.groupBy(*_BUCKET_KEYS, "table")
        .agg(members)
        .withColumn("members", matched)
        .filter("size(members) > 0")
    )
    distinct_buckets = buckets.groupBy("space", "members").agg(
        F.min("bucket").alias("bucket"), F.min("table").alias("table")
    )
    return distinct_buckets.select(
        *_BUCKET_KEYS, "table", F.size("members").alias("size"), inline("members")
    )


def _to_padded_columns(vectors: np.ndarray) -> np.ndarray:
    columns = np.zeros(
        (max(AXES, 1 << (vectors.shape[1] - 1).bit_length()), len(vectors)), np.float32
    )
    columns[: vectors.shape[1]] = vectors.T
    return columns


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest magnitude first so that the squared norm cannot overflow or underflow a double.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _probes_hit_home_bucket(
    query_buckets: np.ndarray, target_buckets: np.ndarray
) -> np.ndarray:
    """Check, for each pair of vectors, whether the query's buckets in one table include the target's home bucket."""
    return (query_buckets == target_buckets[:, :1]).any(axis=1)


def _iter_unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, L2-normalized vectors) in batches that share the same dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        dim_indices = np.flatnonzero(dims == dim)
        for indices in np.array_split(
            dim_indices, math.ceil(len(dim_indices) / _VECTOR_BATCH_SIZE)
        ):
            yield indices, _l2_normalize(_to_matrix(vectors.take(indices)))


def _hash_vectors(vectors: pa.Array, index: CrossPolytopeIndex) -> tuple:
    buckets = np.empty((len(vectors), index.tables, index.probes), np.int64)
    signatures = np.empty(len(vectors), np.int64)
    for indices, unit_vectors in _iter_unit_vectors_by_dimension(vectors):
        buckets[indices], signatures[indices] = index.buckets(
            unit_vectors
        ), index.signs(unit_vectors)
    return (
        to_list_array(
            buckets.ravel(), np.arange(len(vectors) + 1) * index.tables * index.probes
        ),
        signatures,
    )


def _compute_centroid(drawn: pa.Table, threshold: float) -> tuple:
    """Estimate a bucket's centroid direction by summing the unit vectors in its sample's largest connected component."""
    vectors = _l2_normalize(_to_matrix(drawn.sort_by("draw")["vector"]))
    largest_component = vectors[
        largest_component_mask(vectors @ vectors.T >= threshold)
    ]
    return drawn["space"][:1], drawn["bucket"][:1], [largest_component.sum(axis=0)]


def _assign_to_cliques(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple]:
    min_cosine = math.cos(math.acos(threshold) / 2) + _EPSILON
    for batch in batches:
        for indices, unit_vectors in _iter_unit_vectors_by_dimension(batch["vector"]):
            cosines = (
                unit_vectors * _l2_normalize(_to_matrix(batch["centre"].take(indices)))
            ).sum(axis=1)
            yield batch.select([*_CLIQUE_KEYS, "node", "copies"]).take(
                indices[cosines >= min_cosine]
            ).columns


def _verify_candidate_pairs(
    tile: pa.Table, index: CrossPolytopeIndex, threshold: float
) -> tuple:
    """Return a tile's links, except within cliques. A pair that collides in several buckets counts only in the first."""
    nodes = tile["node"].to_numpy()
    vectors = _l2_normalize(_to_matrix(tile["vector"]))
    home_rows = np.flatnonzero(tile["home"].to_numpy())
    partner_rows = np.flatnonzero(tile["partner"].to_numpy())
    cliques = tile["clique"].fill_null(-1).to_numpy()
    needs_check = (cliques[home_rows, None] != cliques[partner_rows]) | (
        cliques[partner_rows] < 0
    )
    left, right = np.nonzero(
        (vectors[home_rows] @ vectors[partner_rows].T >= threshold) & needs_check
    )
    left, right = home_rows[left], partner_rows[right]

    *prev_tables, current_table = (
        _to_matrix(tile["buckets"]).reshape(len(tile), -1, index.probes).swapaxes(0, 1)
    )
    for prev_table in prev_tables:
        if len(left):
            is_new = ~(
                _probes_hit_home_bucket(prev_table[left], prev_table[right])
                | _probes_hit_home_bucket(prev_table[right], prev_table[left])
            )
            left, right = left[is_new], right[is_new]
    is_canonical = (nodes[left] < nodes[right]) | ~_probes_hit_home_bucket(
        current_table[left], current_table[right]
    )
    left = left[is_canonical]
    right = right[is_canonical]
    return build_link_results(
        nodes, tile["copies"].to_numpy(), np.append(left, right), np.append(right, left)
    )
