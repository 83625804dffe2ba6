"""Tests that sequence packing preserves all tokens and respects all limits. Prompts and answers are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ebbwatch.llm.arrays import to_list_array
from ebbwatch.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split,
    pack_bins,
    pack_pieces,
)
from ebbwatch.llm.queries import END_ID, TOKENIZER_FILE, packed_documents, read_table
from ebbwatch.llm.tokenizing import ID_TYPE, Encoder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import records

LENGTH_SCHEMA = "doc_id long, length long, loss_tokens long"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_group_sequences(limits, pieces):
    """Group pieces by sequence ID, asserting that each sequence has contiguous offsets and is within the limits."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate(
            (piece["length"] or 0 for piece in sequence_pieces), initial=0
        )
        assert [piece["offset"] for piece in sequence_pieces] == offsets
        assert length <= limits.tokens and len(sequence_pieces) <= limits.segments
        assert (
            sum(piece["loss_tokens"] or 0 for piece in sequence_pieces)
            <= limits.loss_tokens
        )
    return sequences


@pytest.mark.parametrize("by_word", [False, True])
def test_encoder_matches_tokenizer_with_and_without_word_cache(ids_of, by_word):
    rng = random.Random(0)
    encoder = Encoder(TOKENIZER_FILE, by_word=by_word)
    fragments = [
        *"aAeΣİß字1'.! \t\n\x0b\x1c\x85\xa0́ \x00😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " ",
    ]
    for _ in range(5):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(1, 30)))
                for _ in range(200)
            ),
        ]
        assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == list(
            map(ids_of, texts)
        )


def test_packs_complementary_items_into_same_bin():
    demands = np.array([[7, 1]] * 4 + [[1, 7]] * 4 + [[2, 2]] * 4).T
    item_order, bin_offsets = pack_bins(demands, np.array([10, 10]))
    assert sorted(item_order) == list(range(12))
    assert (
        np.add.reduceat(demands[:, item_order], bin_offsets[:-1], axis=1).tolist()
        == [[10] * 4] * 2
    )


def test_instruction_and_edge_case_rows_round_trip_through_packing(spark, ids_of):
    limits = SequenceLimits(tokens=512, segments=5, loss_tokens=300)
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randint(1, 150)),
            generate_text(-doc_id, rng.randint(0, 300)),
        )
        for doc_id in range(1, 80)
    ]
    rows += [(doc_id, text, None) for doc_id, text in edge_case_documents()]
    examples_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, question string"), "key", "length"
    )
    pieces_df = tokenize_and_split(
        examples_df,
        Encoder(TOKENIZER_FILE, by_word=True),
        END_ID,
        limits,
        prompt="question",
    )
    packed_df = pack_pieces(pieces_df, limits)
    sequences = validate_and_group_sequences(limits, records(packed_df))

    actual = Counter()
    for sequence in records(assemble_sequences(packed_df, limits.tokens, pad_id=7)):
        token_ids, sequence_pieces = (
            np.frombuffer(sequence["ids"], ID_TYPE).tolist(),
            sequences[sequence["sequence_id"]],
        )
        assert sequence["segment_lengths"] == [
            piece["length"] for piece in sequence_pieces
        ]
        assert len(token_ids) == limits.tokens and set(
            token_ids[sum(sequence["segment_lengths"]) :]
        ) <= {7}
        for piece in sequence_pieces:
            for position in range(piece["length"]):
                is_loss_token = position >= piece["length"] - piece["loss_tokens"]
                actual[
                    piece["doc_id"],
                    piece["start"] + position,
                    token_ids[piece["offset"] + position],
                    is_loss_token,
                ] += 1
    expected = Counter()
    for doc_id, text, question in rows:
        prompt_ids = ids_of(question)
        token_ids = [*prompt_ids, *ids_of(text), END_ID]
        expected.update(
            (doc_id, position, token_id, position >= len(prompt_ids))
            for position, token_id in enumerate(token_ids)
        )
    assert actual == expected


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = table(
        spark,
        [(doc_id, 100 + doc_id % 7 * 200, 50) for doc_id in range(300)],
        LENGTH_SCHEMA,
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            pack_pieces(pieces_df.repartition(num_partitions), pool_size=100).collect()
        )
        for num_partitions in (1, 4)
    )
    assert single_partition_rows == multi_partition_rows


def test_heavily_duplicated_row_is_distributed_across_pools(spark, as_if_large):
    rows = [(1, 700, 700)] * 600 + [(None, None, None)]
    packed_rows = records(
        pack_pieces(
            with_conflicting_columns(table(spark, rows, LENGTH_SCHEMA), "offset"),
            pool_size=50,
        )
    )
    validate_and_group_sequences(SequenceLimits(), packed_rows)
    assert len(packed_rows) == len(rows)
    assert (
        max(Counter(piece["sequence_id"] >> 16 for piece in packed_rows).values()) < 100
    )
    assert_conflicting_columns_preserved(packed_rows)


def test_rejects_oversized_piece_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="too large"):
        pack_pieces(table(spark, [(1, 2049, 0)], LENGTH_SCHEMA))
    assert (
        pack_pieces(
            tokenize_and_split(table(spark, []), Encoder(TOKENIZER_FILE), END_ID)
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_low_padding_overhead(spark, data_dir, ids_of):
    token_ids_by_doc = {
        row.doc_id: [*ids_of(row.text), END_ID]
        for row in read_table(spark, data_dir, "documents").collect()
    }
    pieces = records(packed_documents(spark, data_dir))
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_id, start = piece["doc_id"], piece["start"]
        assert start == token_counts[doc_id] and piece["doc_tokens"] == len(
            token_ids_by_doc[doc_id]
        )
        token_counts[doc_id] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids_by_doc[doc_id][start : token_counts[doc_id]], ID_TYPE)
        )
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert token_counts.total() > 0.98 * 2048 * len(
        validate_and_group_sequences(SequenceLimits(), pieces)
    )
