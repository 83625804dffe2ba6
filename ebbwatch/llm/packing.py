"""Sequence packing of training examples, using multi-dimensional bin packing.

Each piece of an example consumes three resources: tokens, one segment, and loss tokens. A sequence is a bin with
a limit on each. The dot-product heuristic (Panigrahy et al., 2011) fills one bin at a time, always choosing the
piece that fits and is best aligned with the remaining capacity. Pieces are hash-partitioned into pools, and
each pool is packed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_binary_array,
)
from ebbwatch.llm.frames import (
    ROW_STRUCT,
    column,
    repartition_evenly,
    map_batches,
    map_groups,
    slice_by_bytes,
    text_column,
    nest_columns,
    unnest_columns,
)
from ebbwatch.llm.tokenizing import Encoder
from ebbwatch.operators.columns import content_hash
from ebbwatch.operators.joins import lookup_join
from ebbwatch.session import stored

# Number of sequence ids reserved per pool, several times the maximum pool size.
_IDS_PER_POOL = 2**16
_PIECES_SCHEMA = (
    "key long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def tokenize_and_split(
    examples: DataFrame,
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Tokenise the examples and split any that exceed the sequence limits.

    An example consists of its `prompt` (excluded from the loss), its `text` and `end_id`. Each piece has the
    example's integer key, `start`, `length`, `loss_tokens` (the number of trailing tokens included in the loss),
    `doc_tokens` and `ids` (little-endian 32-bit integers).

    A null text or prompt is treated as empty, so every row yields a piece, even with a null or duplicate key.
    Texts are never truncated: each token belongs to exactly one piece. Other columns are dropped, and empty
    input produces empty output.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    broadcast_encoder = examples.sparkSession.sparkContext.broadcast(encoder)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                yield _split_examples(
                    batch.take(rows), broadcast_encoder.value, end_id, limits
                )

    input_columns = (
        column(key).cast("long"),
        text_column(prompt) if prompt else lit(""),
        text_column(text),
    )
    pieces = map_batches(
        examples.select(*input_columns).toDF("key", "prompt", "text"),
        _PIECES_SCHEMA,
        split_batches,
    )
    return pieces.withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4096
) -> DataFrame:
    """Assign each piece (length, loss_tokens, ...) a `sequence_id` and an `offset` in that sequence, without gaps.

    Larger pools reduce padding but take longer to pack. Ties are broken by row hash, so the result is independent
    of the input partitioning unless a row has more duplicates than fit in a pool. Duplicate rows are each packed.
    Null sizes are treated as 0, and a piece that exceeds the limits raises ValueError. Empty input produces empty
    output, and existing columns with the output names are overwritten.
    """
    if not 1 <= pool_size <= _IDS_PER_POOL // 8:
        raise ValueError(f"A pool must have from 1 to {_IDS_PER_POOL // 8} pieces")
    sizes = {name: zeroifnull(name).cast("long") for name in ("length", "loss_tokens")}
    rows = stored(
        nest_columns(
            pieces,
            **sizes,
            content=content_hash(pieces),
            serial=monotonically_increasing_id(),
        )
    )
    num_pieces, max_length, max_loss_tokens = rows.agg(
        count("*"), F.max("length"), F.max("loss_tokens")
    ).first()
    if num_pieces and (
        max_length > limits.tokens
        or max_loss_tokens > limits.loss_tokens
        or limits.segments < 1
    ):
        raise ValueError(f"A piece is too large for {limits}; cut it first")

    num_pools = max(1, math.ceil(num_pieces / pool_size))
    rows = rows.withColumn("pool", pmod("content", num_pools))
    skewed_pools = stored(
        rows.groupBy("pool")
        .agg(floor(count("*") / pool_size).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("serial"), coalesce("parts", lit(1)))
    salted_keys = {
        "turn": pmod(col("pool") + salt, num_pools).cast("int"),
        "pool": col("pool") + num_pools * salt,
    }
    rows = repartition_evenly(
        lookup_join(rows, skewed_pools, ["pool"])
        .withColumns(salted_keys)
        .drop("serial", "parts"),
        "turn",
        num_pools,
    )
    output_schema = (
        f"{rows.select(ROW_STRUCT).schema.toDDL()}, sequence_id long, offset long"
    )
    packed = map_groups(
        rows, ["turn", "pool"], output_schema, partial(_pack_pool, limits=limits)
    )
    return unnest_columns(packed, ["sequence_id", "offset"])


def assemble_sequences(packed: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `length` and ordered `segment_lengths` and `segment_loss_tokens`."""
    pieces = sort_array(collect_list(struct("offset", "length", "loss_tokens", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.length").alias("segment_lengths"),
            col("pieces.loss_tokens").alias("segment_loss_tokens"),
        )
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the items (columns of `demands`) into bins, returning their indices in placement order and the bin offsets.

    Each resource is weighted by the number of bins it would need on its own, which prioritises the scarcest one.
    """
    relative_demands = demands / capacity[:, None]
    weighted_demands = (
        relative_demands
        * relative_demands.sum(axis=1, keepdims=True)
        / capacity[:, None]
    )
    is_unplaced = np.ones(demands.shape[1], bool)
    placed, bin_offsets = [], [0]
    while len(placed) < len(is_unplaced):
        remaining_capacity = capacity.copy()
        candidates = np.flatnonzero(is_unplaced)
        while len(candidates):
            best = candidates[
                np.argmax(
                    remaining_capacity @ weighted_demands.take(candidates, axis=1)
                )
            ]
            placed.append(best)
            is_unplaced[best] = False
            remaining_capacity -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining_capacity[:, None]).all(
                    axis=0
                )
                & (candidates != best)
            ]
        bin_offsets.append(len(placed))
    return np.array(placed, int), np.array(bin_offsets)


def _split_examples(
    examples: pa.RecordBatch, encoder: Encoder, end_id: int, limits: SequenceLimits
) -> tuple:
    prompt_ids, prompt_offsets = encoder.encode(examples["prompt"])
    text_ids, text_offsets = encoder.encode(examples["text"])
    prompt_lengths = np.diff(prompt_offsets)
    total_lengths = prompt_lengths + np.diff(text_offsets) + 1
    ids = np.insert(text_ids, text_offsets[1:], end_id)
    ids = np.insert(
        ids,
        np.repeat(text_offsets[:-1] + np.arange(len(prompt_lengths)), prompt_lengths),
        prompt_ids,
    )

    pieces = []
    for row, (prompt_length, total_length) in enumerate(
        zip(prompt_lengths.tolist(), total_lengths.tolist())
    ):
        start = 0
        while start < total_length:
            loss_start = max(start, prompt_length)
            end = min(
                total_length, start + limits.tokens, loss_start + limits.loss_tokens
            )
            pieces.append((row, start, end - start, max(0, end - loss_start)))
            start = end
    row, start, length, loss_tokens = np.array(pieces, np.int64).reshape(-1, 4).T
    return (
        examples["key"].take(row),
        start,
        length,
        loss_tokens,
        total_lengths[row],
        to_binary_array(ids, lengths_to_offsets(length)),
    )


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> tuple:
    order = pc.sort_indices(pool["content"]).to_numpy()
    lengths = pool["length"].to_numpy()[order]
    loss_tokens = pool["loss_tokens"].to_numpy()[order]
    placed, bin_offsets = pack_bins(
        np.stack([lengths, np.ones_like(lengths), loss_tokens]), np.array(limits)
    )
    bin_ids = offsets_to_segment_ids(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[placed])
    first_id = pool["pool"][0].as_py() * _IDS_PER_POOL
    return (
        pool[ROW_STRUCT].take(order[placed]),
        first_id + bin_ids,
        token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
    )
