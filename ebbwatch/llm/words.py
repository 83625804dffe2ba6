"""Vectorized tokenization, hashing and character classification over Arrow buffers."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    segment_reduce,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# Unicode has no letters or digits beyond its first four planes.
CHAR_TABLE_SIZE = 0x40000


class CharClass(IntEnum):
    """Character classes. Letters from caseless scripts are classified as lowercase."""

    LOWER, UPPER, MARK, DIGIT, FULL_STOP, EXCLAMATION, PUNCTUATION, SYMBOL = range(8)


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text i are `strings[offsets[i]:offsets[i + 1]]`."""

    strings: pa.Array
    offsets: np.ndarray
    # Byte offsets of each word in the concatenated text buffer.
    starts: np.ndarray
    ends: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching WORD_PATTERN. Null texts produce no words."""
    data, byte_offsets = from_binary_array(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    strings = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts), pa.string()
    )
    return Words(strings, np.searchsorted(starts, byte_offsets), starts, ends)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, processing it in 8-byte chunks."""
    data, byte_offsets = from_binary_array(strings)
    lengths = np.diff(byte_offsets)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        uint64_windows[np.repeat(byte_offsets[:-1], chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return segment_reduce(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts),
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word shingle hashes and per-text offsets. Shorter texts yield one shingle, or none if empty."""
    lengths = np.diff(offsets)
    # Zero-pad each text so shingles never cross text boundaries.
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    combined = padded[: starts[-1]].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift + starts[-1]]
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(
        combined[concat_ranges(starts[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and per-string offsets. Null strings are treated as empty."""
    code_points = np.frombuffer(
        from_binary_array(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(strings).fill_null(0).to_numpy()
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the CharClass of each code point."""
    return _build_char_class_table().take(code_points, mode="clip")


@cache
def _build_char_class_table() -> np.ndarray:
    categories = np.array(
        [unicodedata.category(chr(code_point)) for code_point in range(CHAR_TABLE_SIZE)]
    )
    table = np.full(CHAR_TABLE_SIZE, CharClass.SYMBOL, np.uint8)
    class_by_category = {
        "L": CharClass.LOWER,
        "Lu": CharClass.UPPER,
        "M": CharClass.MARK,
        "N": CharClass.DIGIT,
        "P": CharClass.PUNCTUATION,
    }
    for prefix, char_class in class_by_category.items():
        table[np.strings.startswith(categories, prefix)] = char_class
    for characters, char_class in {
        ".?…。？؟।": CharClass.FULL_STOP,
        "!！": CharClass.EXCLAMATION,
        "#%&*@\\_{}": CharClass.SYMBOL,
    }.items():
        table[list(map(ord, characters))] = char_class
    return table
