"""Batch encoding of texts into token ids."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbwatch.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from ebbwatch.llm.words import split_words

ID_TYPE = "<u4"

_CACHE_BYTES = 32 * 2**20
_ENCODE_BATCH_SIZE = 2048


class Encoder:
    """Wraps a `tokenizers` definition file. It is read once and shipped with tasks, so executors need no file access.

    Set `by_word` for a tokenizer that drops whitespace and never merges across it. Each worker then caches
    token ids per word, which gives the same result several times faster.
    """

    def __init__(self, file: str, folder: str | None = None, by_word: bool = False):
        """Resolve a relative `file` against `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        self._definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), file
        ).read_text(encoding="utf-8")
        self._by_word = by_word
        self._tokenizer = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncating or adding special tokens. Nulls yield no tokens."""
        if not self._by_word:
            return from_binary_array(self._encode_each(texts.fill_null("")), ID_TYPE)
        words = split_words(texts)
        if not len(words.strings):
            return np.empty(0, ID_TYPE), words.offsets
        vocabulary, inverse = words.distinct()
        ids, offsets = from_binary_array(
            self._recall(vocabulary).take(inverse), ID_TYPE
        )
        return ids, offsets[words.offsets]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching misses until the cache is full. Common words appear early."""
        match_indices = pc.index_in(self._words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_each(new_words)
        ids = pa.concat_arrays([self._ids.filter(match_indices.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_new))))

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = (
                strings.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), int))
            chunks.append(
                to_binary_array(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)
            )
        return pa.concat_arrays(chunks)
