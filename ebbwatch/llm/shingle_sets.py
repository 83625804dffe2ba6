"""Shingle sets and candidate generation by prefix filtering for the Jaccard similarity join.

With shingles sorted by ascending frequency, two sets with similarity >= t must share a shingle in their prefixes,
the first n - ceil(t * n) + 1 shingles of each. Most texts have only unique shingles in their prefix and need
no comparison. Shared prefix shingles link the rest into connected components, called neighbourhoods.

Texts are hash-partitioned into blocks once. Each block sends its distinct shingles in bulk to the buckets that
count them, and receives their frequencies in the same order. Even a very common shingle is sent once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, first, pmod, xxhash64

from ebbwatch.llm.arrays import (
    segment_value_counts,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_binary_array,
    to_list_array,
    segment_reduce,
)
from ebbwatch.llm.components import connected_components, find_component_roots
from ebbwatch.llm.frames import (
    SLICE_BYTES,
    repartition_evenly,
    map_batches,
    map_cogroups,
    map_groups,
)
from ebbwatch.llm.words import hash_shingles, hash_strings, split_words
from ebbwatch.session import stored

_TEXTS_SCHEMA = "digest binary, first_id long, copies long, text string"
_SETS_SCHEMA = (
    "node long, digest binary, first_id long, copies long, n_shingles long,"
    " root long, rare array<long>, shingles binary"
)
_HALF_HASH_BITS = np.uint64(32)
# Counting the shingles of this many blocks uses about as much memory as shingling a single block.
_BLOCKS_PER_BUCKET = 4


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus offsets. ASCII letters are lowercased."""
    words = split_words(pc.ascii_lower(texts))
    shingles, _, offsets = segment_value_counts(
        *hash_shingles(hash_strings(words.strings), words.offsets, width)
    )
    return shingles, offsets


def build_set_nodes(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Build and materialise one graph node per distinct text from (id, digest, text) rows.

    `shingles` is populated only for near-duplicate candidates. `root` links a node to its neighbours within
    the block, and `rare` links it to those in other blocks.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(total_bytes / SLICE_BYTES))
    num_buckets = max(parallelism, num_blocks // _BLOCKS_PER_BUCKET)
    block_id = pmod(xxhash64("digest"), num_blocks).cast("int")
    distinct_texts = (
        repartition_evenly(
            map_batches(texts, _TEXTS_SCHEMA, _collapse_duplicates).withColumn(
                "block", block_id
            ),
            "block",
            num_blocks,
        )
        .groupBy("block", "digest")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("copies"),
            first("text").alias("text"),
        )
    )
    request_schema = "block int, bucket int, keys binary, counts binary"
    requests = map_groups(
        distinct_texts,
        ["block"],
        request_schema,
        partial(_build_frequency_requests, width=width, buckets=num_buckets),
    )
    requests = repartition_evenly(requests, "bucket", num_buckets)
    replies = map_groups(
        requests,
        ["bucket"],
        "block int, bucket int, levels binary",
        _build_frequency_responses,
    )
    replies = repartition_evenly(replies, "block", num_blocks)
    build_nodes = partial(_build_block_nodes, width=width, threshold=threshold)
    return stored(
        map_cogroups(distinct_texts, replies, ["block"], _SETS_SCHEMA, build_nodes)
    )


def find_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return all non-isolated nodes, each with the smallest node id in its connected component as `root`."""
    postings = nodes.select("node", explode("rare").alias("shingle"))
    cross_block_edges = postings.select(
        "node", F.min("node").over(Window.partitionBy("shingle")).alias("root")
    )
    non_root_nodes = connected_components(
        cross_block_edges.union(nodes.select("node", "root"))
    )
    return non_root_nodes.union(
        non_root_nodes.selectExpr("root AS node", "root").distinct()
    )


def _collapse_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        table = pa.table(
            {"digest": batch["digest"], "id": batch["id"], "row": np.arange(len(batch))}
        )
        groups = table.group_by("digest", use_threads=False).aggregate(
            [("id", "min"), ("row", "count"), ("row", "min")]
        )
        yield groups["digest"], groups["id_min"], groups["row_count"], batch[
            "text"
        ].take(groups["row_min"])


def _build_frequency_requests(block: pa.Table, width: int, buckets: int) -> tuple:
    shingles, counts = np.unique(
        compute_shingle_sets(block["text"], width)[0], return_counts=True
    )
    # The high 32 bits of a hash select the bucket and the low 32 bits are the key within it. A key collision
    # overestimates the frequency of both shingles, which adds comparisons but never misses a match.
    bucket_ids, sizes = np.unique(
        (shingles >> _HALF_HASH_BITS) * np.uint64(buckets) >> _HALF_HASH_BITS,
        return_counts=True,
    )
    offsets = lengths_to_offsets(sizes)
    keys = shingles.astype(np.uint32)
    counts = np.minimum(counts, 255).astype(np.uint8)
    return (
        np.full(len(bucket_ids), block["block"][0].as_py()),
        bucket_ids,
        to_binary_array(keys, offsets),
        to_binary_array(counts, offsets),
    )


def _build_frequency_responses(bucket: pa.Table) -> tuple:
    """Return each shingle's log document frequency, quantised to one byte; 0 means it occurs in only one text."""
    keys, offsets = from_binary_array(bucket["keys"], np.uint32)
    packed = np.sort(
        keys.astype(np.uint64) << _HALF_HASH_BITS
        | np.arange(len(keys), dtype=np.uint64)
    )
    sort_order = packed.astype(np.uint32)
    keys = packed >> _HALF_HASH_BITS
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
    )
    frequencies = segment_reduce(
        from_binary_array(bucket["counts"])[0][sort_order], run_offsets
    )
    log_freqs = np.empty(len(keys), np.uint8)
    log_freqs[sort_order] = np.repeat(
        np.ceil(6 * np.log2(frequencies)).astype(np.uint8), np.diff(run_offsets)
    )
    return bucket["block"], bucket["bucket"], to_binary_array(log_freqs, offsets)


def _build_block_nodes(
    block: pa.Table, replies: pa.Table, width: int, threshold: Fraction
) -> tuple:
    shingles, offsets = compute_shingle_sets(block["text"], width)
    sizes = np.diff(offsets)
    log_freqs = from_binary_array(replies.sort_by("bucket")["levels"])[0][
        np.unique(shingles, return_inverse=True)[1]
    ]

    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    shared_prefix_sizes = np.maximum(
        max_unmatched + 1 - segment_reduce(log_freqs == 0, offsets), 0
    )
    set_ids = offsets_to_segment_ids(offsets)
    candidate_mask = shared_prefix_sizes[set_ids] > 0
    shared_idx = np.flatnonzero(candidate_mask & (log_freqs > 0))
    # The stable sort breaks frequency ties by hash, so the order is consistent across sets.
    shared_idx = shared_idx[
        np.argsort(set_ids[shared_idx] * 256 + log_freqs[shared_idx], kind="stable")
    ]
    prefix_idx = shared_idx[
        concat_ranges(
            np.searchsorted(set_ids[shared_idx], np.arange(len(block))),
            shared_prefix_sizes,
        )
    ]

    # The first set with a given prefix shingle represents all others in the block that have it.
    _, first_idx, inverse = np.unique(
        shingles[prefix_idx], return_index=True, return_inverse=True
    )
    roots = find_component_roots(
        len(block), set_ids[prefix_idx], set_ids[prefix_idx[first_idx[inverse]]]
    )
    representative_idx = prefix_idx[np.sort(first_idx)]
    rare_shingles = to_list_array(
        shingles[representative_idx].view(np.int64),
        np.searchsorted(set_ids[representative_idx], np.arange(len(block) + 1)),
    )

    node_ids = (block["block"][0].as_py() << 32) + np.arange(len(block))
    candidate_sets = to_binary_array(
        shingles[candidate_mask], lengths_to_offsets(sizes * (shared_prefix_sizes > 0))
    )
    return (
        node_ids,
        block["digest"],
        block["first_id"],
        block["copies"],
        sizes,
        node_ids[roots],
        rare_shingles,
        candidate_sets,
    )
