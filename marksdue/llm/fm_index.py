"""FM-index for a single shard (Ferragina and Manzini, 2000), with vectorized batch queries."""

import numpy as np

from marksdue.llm.arrays import mark_duplicate_runs, offsets, mark_run_starts

SAMPLE_INTERVAL = 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_len = 63 // bits_per_symbol
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys = keys << bits_per_symbol | padded[step : step + size]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffix_array[tied_rows[sort_order]]
        is_run_start = mark_run_starts(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        still_tied = mark_duplicate_runs(is_run_start)
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class RankBitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def branch(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions into the zeros or ones side (per ``bits``) of a stable, zeros-first partition."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Pointerless wavelet tree in which all nodes on a level share one bit vector.

    Levels branch on the least significant bit first, so the leaves are sorted by symbol. A
    traversal therefore ends at the count of all smaller symbols plus the queried symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its occurrences before the position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.branch(positions, symbols >> level & 1)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return ``sorted_rank`` for the symbol stored at each position (the LF mapping)."""
        for bit_vector in self._levels:
            positions = bit_vector.branch(positions, bit_vector.is_set(positions))
        return positions


class FMIndex:
    """Phrase index over positive integers that stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray):
        text = np.pad(text, (0, 1))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Each phrase is a slice of ``symbols``, where 0 represents an out-of-vocabulary symbol.
        """
        row_bounds = np.tile([[0], [self._size]], len(starts))
        remaining = lengths.copy()
        active = np.flatnonzero(lengths)
        while len(active):
            remaining[active] -= 1
            current_symbols = symbols[starts[active] + remaining[active]]
            low, high = self._transform.sorted_rank(
                current_symbols, row_bounds[:, active]
            ) * (current_symbols > 0)
            row_bounds[:, active] = low, high
            active = active[(low < high) & (remaining[active] > 0)]
        return row_bounds[0], row_bounds[1] - row_bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.is_set(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.own_sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions
