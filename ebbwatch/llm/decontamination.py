"""Detect benchmark contamination in documents using approximate substring matching.

If an item is split into k + 1 pieces, any match with at most k edits contains one piece unchanged. An Aho-Corasick
automaton finds the pieces, and Myers' bit-parallel edit distance verifies the surrounding text. The same pigeonhole
argument applies to runs of consecutive pieces, so hits are first prefiltered in batches against a run that fits in a
machine word. The benchmark is broadcast to avoid shuffling the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    least,
    octet_length,
    pmod,
    xxhash64,
)

from ebbwatch.llm.arrays import lengths_to_offsets, concat_ranges
from ebbwatch.llm.frames import (
    ROW_STRUCT,
    ROW_BYTES,
    add_text_columns,
    column,
    compute_digest,
    text_column,
    nest_columns,
    unnest_columns,
)
from ebbwatch.llm.words import (
    CHAR_TABLE_SIZE,
    CharClass,
    to_code_points,
    classify_code_points,
)
from ebbwatch.operators.joins import lookup_join
from ebbwatch.session import stored

_RUN_BITS = 32
_HIT_BATCH_SIZE = 2**14
_SPACE = ord(" ")
_MATCHES_SCHEMA = "item_ids array<long>, edit_distance int"

Bits = TypeVar("Bits", int, np.ndarray)


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_length: int = 20,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    bytes_per_pass: int = 4 * 2**20,
) -> DataFrame:
    """Add a `contaminated` flag, the sorted `item_ids` of matching benchmark items, and their minimum `edit_distance`.

    Both sides are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item of n
    normalized characters matches if it is within floor(error_rate * n) edits of a substring of the text.
    Null items are skipped, as are items shorter than `min_length`, which would match by chance.

    Each task needs about 100 times `bytes_per_pass` in memory. Larger benchmarks take multiple passes, each of
    which rescans the documents and materializes only its hits.

    Texts are never truncated. Null or empty texts are uncontaminated, and uncontaminated texts have a null distance.
    Duplicate rows are preserved, and each item id, which may be null, is listed once. An empty benchmark matches
    nothing, empty input yields empty output, and existing columns with the output names are overwritten.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("The error rate must be from 0 to below 0.5")
    items = benchmark.select(
        column(item_key).cast("long"), text_column(item_text)
    ).toDF("id", "text")
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_passes = math.ceil(total_bytes / bytes_per_pass)

    def search_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard = items.filter(
            col("text").isNotNull()
            & (pmod(xxhash64("id", "text"), num_passes) == shard_id)
        )
        index = df.sparkSession.sparkContext.broadcast(
            ItemIndex(shard.distinct().toArrow(), error_rate, min_length)
        )
        df = df.withColumn("text", col(ROW_STRUCT)[text])
        return add_text_columns(
            df, "text", _MATCHES_SCHEMA, lambda texts: index.value.search(texts)
        )

    nested_df = nest_columns(documents, digest=compute_digest(column(text)))
    if num_passes == 1:
        matches_df = search_shard(nested_df, 0)
    else:
        prior_hits = _aggregate_hits_by_digest(
            search_shard(nested_df, shard_id) for shard_id in range(1, num_passes)
        )
        ids = array_sort(array_union("item_ids", coalesce("earlier_ids", "item_ids")))
        merged_cols = {
            "item_ids": ids,
            "edit_distance": least("edit_distance", "earlier_distance"),
        }
        matches_df = search_shard(
            lookup_join(nested_df, prior_hits, ["digest"]), 0
        ).withColumns(merged_cols)
    flagged_df = matches_df.withColumn("contaminated", col("edit_distance").isNotNull())
    return unnest_columns(flagged_df, ["contaminated", "item_ids", "edit_distance"])


def _aggregate_hits_by_digest(pass_dfs: Iterable[DataFrame]) -> DataFrame:
    """Aggregate hits into one materialized row per text digest. Passes run sequentially to bound memory usage."""
    hit_dfs = (
        df.filter("edit_distance IS NOT NULL").select(
            "digest", "item_ids", "edit_distance"
        )
        for df in pass_dfs
    )
    by_digest = reduce(
        DataFrame.union, (stored(df.distinct()) for df in hit_dfs)
    ).groupBy("digest")
    ids = flatten(collect_list("item_ids")).alias("earlier_ids")
    return stored(by_digest.agg(ids, F.min("edit_distance").alias("earlier_distance")))


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts for matching and return their code points and offsets."""
    code_points, offsets = to_code_points(texts)
    code_points = _build_normalization_table().take(code_points, mode="clip")
    is_extra_space = np.zeros(len(code_points) + 1, bool)
    is_extra_space[1:-1] = (code_points[1:] == _SPACE) & (code_points[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return code_points[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def myers_distances(
    match_masks: Iterable[Bits], pattern_length: Bits, full_mask: Bits
) -> Iterator[Bits]:
    """Yield the minimum edit distance of a pattern match ending at each text position (Myers, 1999).

    Each match mask sets the bits of the pattern positions equal to that text character, and `full_mask` sets all of
    them. Accepts arbitrary-precision Python integers, or arrays of machine words to process many patterns at once.
    """
    v_pos = full_mask
    v_neg = full_mask ^ full_mask
    distance = pattern_length
    last_bit = pattern_length - 1
    for match_mask in match_masks:
        vertical = match_mask | v_neg
        horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(vertical | h_pos)) & full_mask
        v_neg = h_pos & vertical
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = myers_distances(
        map(char_masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
    )
    return min(distances, default=len(pattern))


class ItemIndex:
    """Search index of benchmark item pieces and the runs of consecutive pieces used to prefilter their hits."""

    def __init__(self, items: pa.Table, error_rate: float, min_length: int):
        code_points, offsets = normalize_texts(items["text"].combine_chunks())
        ids_by_text = defaultdict(set)
        for item_id, (start, end) in zip(items["id"].to_pylist(), pairwise(offsets)):
            ids_by_text[_decode_code_points(code_points[start:end]).strip()].add(
                item_id
            )
        self._items = [item for item in ids_by_text if len(item) >= max(min_length, 1)]
        self._ids = [ids_by_text[item] for item in self._items]
        self._budgets = [
            math.floor(error_rate * len(item) + 1e-9) for item in self._items
        ]

        postings = defaultdict(list)
        runs = []
        patterns = []
        for item_index, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            for bounds in _split_into_piece_runs(len(item), max_edits + 1):
                for start, end in pairwise(bounds):
                    postings[item[start:end]].append((len(runs), end - 1 - bounds[0]))
                patterns.append(item[bounds[0] : bounds[-1]][:_RUN_BITS])
                runs.append((item_index, bounds[0], len(patterns[-1]), len(bounds) - 2))
        self._run_item, self._run_start, self._run_length, self._run_budget = (
            np.array(runs, int).reshape(-1, 4).T
        )
        self._use_run, self._use_end = (
            np.array(list(chain(*postings.values())), int).reshape(-1, 2).T
        )
        self._use_offsets = lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()], int)
        )

        # Characters are compared by their low byte only, which allows a few false positives but no false negatives.
        self._matches = np.zeros((len(runs), 256), np.uint32)
        for char_masks, pattern in zip(self._matches, patterns):
            for position, character in enumerate(pattern):
                char_masks[ord(character) & 255] |= 1 << position
        self._automaton = ahocorasick.Automaton()
        for item_index, piece in enumerate(postings):
            self._automaton.add_word(piece, item_index)
        self._automaton.make_automaton()

    def search(self, texts: pa.Array) -> tuple[list[list], list[int | None]]:
        """Return the matching item ids and their minimum edit distance for each text."""
        code_points, offsets = normalize_texts(texts)
        joined = _decode_code_points(code_points)
        low_bytes = code_points.astype(np.uint8)
        candidates = defaultdict(set)
        hits = chain.from_iterable(self._automaton.iter(joined) if self._items else ())
        while len(
            hit_batch := np.fromiter(islice(hits, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            for end, item, start in self._promising(
                low_bytes, hit_batch[0::2], hit_batch[1::2]
            ):
                row = np.searchsorted(offsets, end, side="right") - 1
                for *pair, position in zip(row.tolist(), item.tolist(), start.tolist()):
                    candidates[tuple(pair)].add(position)

        matches = [{} for _ in range(len(texts))]
        for (row, item), starts in candidates.items():
            pattern, max_edits = self._items[item], self._budgets[item]
            windows = _merge_windows(
                [
                    (start - max_edits, start + len(pattern) + max_edits)
                    for start in sorted(starts)
                ]
            )
            substrings = {
                joined[max(start, offsets[row]) : min(end, offsets[row + 1])]
                for start, end in windows
            }
            if (
                distance := min(
                    substring_distance(pattern, substring) for substring in substrings
                )
            ) <= max_edits:
                matches[row][item] = distance
        ids = [
            [item_id for item in distances for item_id in self._ids[item]]
            for distances in matches
        ]
        return ids, [min(distances.values(), default=None) for distances in matches]

    def _promising(
        self, text: np.ndarray, ends: np.ndarray, piece_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (hit end, item index, item start) arrays for hits whose run matches with fewer edits than pieces."""
        counts = self._use_offsets[piece_ids + 1] - self._use_offsets[piece_ids]
        # A piece can belong to many items, so batch by the number of comparisons rather than the number of hits.
        split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _HIT_BATCH_SIZE)) + 1
        for hits in np.split(np.arange(len(ends)), split_points):
            posting = concat_ranges(self._use_offsets[piece_ids[hits]], counts[hits])
            end = np.repeat(ends[hits], counts[hits])
            run, start = self._use_run[posting], end - self._use_end[posting]
            max_edits, mask_offset = self._run_budget[run], 256 * run
            steps = range(-max_edits.max(), _RUN_BITS + max_edits.max())
            match_masks = (
                self._matches.take(mask_offset + text.take(start + step, mode="clip"))
                for step in steps
            )
            distances = myers_distances(
                match_masks,
                self._run_length[run].astype(np.uint32),
                ~np.zeros(1, np.uint32),
            )
            is_match = reduce(np.minimum, distances) <= max_edits
            yield end[is_match], self._run_item[run[is_match]], start[
                is_match
            ] - self._run_start[run[is_match]]


def _split_into_piece_runs(length: int, num_pieces: int) -> list[list[int]]:
    """Split an item into near-equal pieces and return their boundaries, grouped into machine-word-sized runs."""
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    num_runs = math.ceil(
        num_pieces / max(1, _RUN_BITS // math.ceil(length / num_pieces))
    )
    return [
        bounds[first : last + 1]
        for first, last in pairwise(
            num_pieces * run // num_runs for run in range(num_runs + 1)
        )
    ]


def _merge_windows(windows: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = [windows[0]]
    for start, end in windows[1:]:
        merged.append((merged.pop()[0] if start <= merged[-1][1] else start, end))
    return merged


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _build_normalization_table() -> np.ndarray:
    table = np.arange(CHAR_TABLE_SIZE, dtype="<u4")
    classes = classify_code_points(table)
    table[classes == CharClass.UPPER] = [
        ord(chr(code).lower()[0]) for code in table[classes == CharClass.UPPER]
    ]
    table[classes > CharClass.DIGIT] = _SPACE
    return table
