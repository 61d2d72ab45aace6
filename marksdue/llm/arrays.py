"""Array routines for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier, 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers, the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some adjoining stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def mark_duplicate_runs(heads: np.ndarray) -> np.ndarray:
    """Whether each value belongs to a run of two or more, given the runs' heads."""
    return ~(heads & np.roll(heads, -1))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to ``limit`` at most, or that hold one item."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Hand Arrow's freed memory back. Workers outlive their tasks, and would keep it while idle."""
    pa.default_memory_pool().release_unused()
