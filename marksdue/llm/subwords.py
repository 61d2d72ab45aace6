"""Feature hashing for text: words, character n-grams and word bigrams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marksdue.llm.arrays import (
    GOLDEN_GAMMA,
    mark_duplicate_runs,
    ranges,
    mark_run_starts,
)
from marksdue.llm.words import WHITESPACE_SPLIT_TABLE, SPACE, Words

CHAR_NGRAM_SIZES = (3, 4)
# Two buckets are reserved. END_OF_TEXT is appended to every text, so even an empty one has a
# feature. ECHO replaces any bigram that starts a phrase repeated within the same text.
END_OF_TEXT, ECHO = 0, 1
REPETITION_WINDOW_WORDS = 4


class SubwordKeys(NamedTuple):
    """Keys of one feature type. Vocabulary word ``v`` has ``counts[v]`` keys at ``starts[v]``."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the keys of each vocabulary word."""
        boundaries = np.stack([self.starts, self.starts + self.counts], axis=1).ravel()
        return np.add.reduceat(np.append(values[self.keys], 0), boundaries)[::2] * (
            self.counts > 0
        )


@dataclass(frozen=True)
class Features:
    """Feature buckets for a batch of texts, stored per vocabulary word and per bigram position."""

    words: Words
    of_words: list[SubwordKeys]
    of_pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "Features":
        """Hash whole texts' features into ``num_buckets`` buckets, keeping case and punctuation."""

        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (
                ECHO
                + 1
                + ((hashes >> 32) * (num_buckets - ECHO - 1) >> 32).view(np.int64)
            )

        words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
        word_features = [
            subwords._replace(keys=to_buckets(subwords.keys))
            for subwords in _hash_subwords(words)
        ]
        phrase_hashes = words.window_hashes(
            REPETITION_WINDOW_WORDS
        ) + words.owners.view(np.uint64)
        bigram_buckets = to_buckets(words.window_hashes(2))
        phrase_order = np.argsort(phrase_hashes)
        bigram_buckets[
            phrase_order[
                mark_duplicate_runs(mark_run_starts(phrase_hashes[phrase_order]))
            ]
        ] = ECHO
        return cls(words, word_features, bigram_buckets)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the bucket of every feature in one text, including duplicates."""
        span = slice(*self.words.bounds[text_index : text_index + 2])
        word_ids = self.words.symbols[span]
        subword_buckets = [
            keys[ranges(starts[word_ids], counts[word_ids])]
            for keys, starts, counts in self.of_words
        ]
        return np.concatenate([*subword_buckets, self.of_pairs[span], [END_OF_TEXT]])

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over all features of each text."""

        def sum_per_text(
            word_values: np.ndarray, bigram_values: np.ndarray | int
        ) -> np.ndarray:
            terms = word_values[self.words.symbols] + bigram_values
            return np.bincount(self.words.owners, terms, len(self.words.counts))

        sums = sum_per_text(
            sum(subwords.sums(values) for subwords in self.of_words),
            values[self.of_pairs],
        )
        counts = sum_per_text(sum(subwords.counts for subwords in self.of_words), 1)
        return (sums + values[END_OF_TEXT]) / (counts + 1)


def _hash_subwords(words: Words) -> Iterator[SubwordKeys]:
    """Hash the vocabulary words and their character n-grams, with spaces as boundary markers."""
    vocabulary_text = " " + words.spelled.decode(errors="replace")
    code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), np.uint32)
    boundaries = np.flatnonzero(code_points == SPACE)
    padded_lengths = np.diff(boundaries) + 1
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    yield SubwordKeys(
        words.vocabulary_hashes,
        np.arange(len(boundaries) - 1),
        np.ones_like(padded_lengths),
    )
    for length in range(1, max(CHAR_NGRAM_SIZES) + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
        if length in CHAR_NGRAM_SIZES:
            yield SubwordKeys(
                ngram_hashes,
                boundaries[:-1],
                np.maximum(padded_lengths - length + 1, 0),
            )
