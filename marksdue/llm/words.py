"""Tokenize batches of text into integer word IDs without creating a Python object per word."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marksdue.llm.arrays import (
    GOLDEN_GAMMA,
    offsets,
    slice_by_size,
    ranges,
    release_memory,
    splitmix64_mix,
)

SPACE = 0x20
# A task's working memory is tens of times the size of the text it processes at once.
CHUNK_BYTES = 2 * 2**20


def _build_split_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


WHITESPACE_SPLIT_TABLE = _build_split_table(string.whitespace.encode(), fold_case=False)
LOWERCASE_WHITESPACE_SPLIT_TABLE = _build_split_table(
    string.whitespace.encode(), fold_case=True
)
LOWERCASE_ALNUM_TOKENIZER = _build_split_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts of at most ``max_bytes``. A longer text gets its own slice."""
    for chunk in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    ):
        yield chunk
        release_memory()


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches to limit the bytes of ``text`` in each."""
    for batch in batches:
        for chunk in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[chunk]


@dataclass(frozen=True)
class Words:
    """A batch of texts as one flat, dictionary-encoded sequence of words.

    Word ``i`` is ``vocabulary[symbols[i]]`` and spans bytes ``starts[i]`` to ``ends[i]``
    of ``joined``. Text ``t`` starts at byte ``text_starts[t]`` and at word ``bounds[t]``.
    """

    joined: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    symbols: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray, split_table: bytes) -> "Words":
        """Tokenize texts with one of this module's translation tables. Nulls yield no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        joined = b" ".join([b"", *encoded.to_pylist(), b""])
        text_starts = offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        text_bytes = np.frombuffer(joined.translate(split_table), np.uint8)
        word_mask = text_bytes != SPACE
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        buffers = [
            None,
            pa.py_buffer(offsets(ends - starts)),
            pa.py_buffer(text_bytes[word_mask]),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_starts)
        word_ids = words.indices.to_numpy()
        return cls(
            joined, text_starts, starts, ends, bounds, word_ids, words.dictionary
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spelled(self) -> bytes:
        """The concatenated vocabulary, with a space after each word."""
        word_list = pa.LargeListArray.from_arrays(
            [0, len(self.vocabulary)], self.vocabulary
        )
        joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        return joined and joined + b" "

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, deterministic across tasks.

        Words are read in 8-byte blocks, each mixed with its distance from the end of the word.
        """
        sizes = pc.binary_length(self.vocabulary).to_numpy()
        block_counts = (sizes + 7) // 8
        block_offsets = 8 * ranges(np.zeros_like(sizes), block_counts)
        uint64_view = np.ndarray(
            len(self.spelled), "<u8", self.spelled + bytes(8), strides=(1,)
        )
        blocks = uint64_view[
            np.repeat(offsets(sizes + 1)[:-1], block_counts) + block_offsets
        ]
        remaining_bytes = (np.repeat(sizes, block_counts) - block_offsets).view(
            np.uint64
        )
        blocks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        block_hashes = splitmix64_mix(
            splitmix64_mix(blocks) + remaining_bytes * GOLDEN_GAMMA
        )
        return np.add.reduceat(block_hashes, offsets(block_counts)[:-1])

    def window_starts(self, width: int, keep_short: bool = False) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within one text.

        With ``keep_short``, a non-empty text shorter than ``width`` also gets one window.
        """
        is_start = np.arange(len(self.symbols)) + width <= np.repeat(
            self.bounds[1:], self.counts
        )
        if keep_short:
            is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start)

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width`` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.symbols)) + self.owners * width
        size = len(self.symbols) + len(self.counts) * width
        padded = np.zeros(size + width, np.uint64)
        hashes = np.zeros(size, np.uint64)
        padded[positions] = self.vocabulary_hashes[self.symbols]
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[offset : offset + size]
        return splitmix64_mix(hashes[positions])

    def without(self, text_index: int, spans: Sequence[dict]) -> bytes:
        """Return a text with word ``spans`` removed. Spans must be sorted and non-overlapping."""
        first_word = self.bounds[text_index]
        cursor = self.text_starts[text_index]
        parts = []
        for span in spans:
            parts.append(self.joined[cursor : self.starts[first_word + span["start"]]])
            cursor = self.ends[first_word + span["end"] - 1]
        return b"".join(
            [*parts, self.joined[cursor : self.text_starts[text_index + 1] - 1]]
        )
