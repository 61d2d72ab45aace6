"""SuperMinHash signatures (Ertl, 2017), vectorized over many sets.

Each element generates its own permutation of the signature slots, and its hash value for the slot
of rank ``j`` is ``j`` plus a random fraction. Each slot keeps its minimum value. Because one element
cannot take many slots by chance, similarity estimates have lower variance than with independent
hashes. Once every slot of a set is filled, no later rank can lower a value, so the set stops early.
"""

import numpy as np

from marksdue.llm.arrays import (
    GOLDEN_GAMMA,
    offsets,
    slice_by_size,
    ranges,
    splitmix64_mix,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
# Number of elements whose permutations are held in memory at once, at one or two bytes per slot.
ELEMENT_BATCH_SIZE = 16_384


def draw(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and hash value (in 2**-32 units) at a rank."""
    bits = splitmix64_mix(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    swap_indices = rank + ((bits >> 32) * (num_slots - rank) >> 32).view(np.int64)
    return swap_indices, bits & 0xFFFFFFFF | rank << 32


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one row of ``num_slots`` values per set. The sets are concatenated in ``elements``."""
    signatures = np.full((len(sizes), num_slots), EMPTY_SLOT)
    swap_indices, hash_values = draw(elements, 0, num_slots)
    np.minimum.at(
        signatures.ravel(),
        np.repeat(np.arange(len(sizes)) * num_slots, sizes) + swap_indices,
        hash_values,
    )
    # Sets of similar size need a similar number of ranks, so batch them together.
    unfinished = np.flatnonzero((sizes > 0) & (signatures.max(axis=1) == EMPTY_SLOT))
    unfinished = unfinished[np.argsort(sizes[unfinished])]
    starts = offsets(sizes)
    for chunk in slice_by_size(sizes[unfinished], ELEMENT_BATCH_SIZE):
        set_indices = unfinished[chunk]
        _update_with_later_ranks(
            signatures,
            set_indices,
            sizes[set_indices],
            elements[ranges(starts[set_indices], sizes[set_indices])],
        )
    return signatures


def _update_with_later_ranks(
    signatures: np.ndarray,
    set_indices: np.ndarray,
    sizes: np.ndarray,
    elements: np.ndarray,
) -> None:
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * num_slots
    signature_offsets = np.repeat(set_indices * num_slots, sizes)
    permutations[row_offsets + draw(elements, 0, num_slots)[0]] = 0
    for rank in range(1, num_slots):
        swap_indices, hash_values = draw(elements, rank, num_slots)
        swap_indices += row_offsets
        np.minimum.at(
            signatures.ravel(),
            signature_offsets + permutations[swap_indices],
            hash_values,
        )
        permutations[swap_indices] = permutations[row_offsets + rank]
        is_unfinished = signatures[set_indices].max(axis=1) == EMPTY_SLOT
        if not is_unfinished.any():
            return
        if not is_unfinished.all():
            element_mask = np.repeat(is_unfinished, sizes)
            set_indices = set_indices[is_unfinished]
            sizes = sizes[is_unfinished]
            elements = elements[element_mask]
            row_offsets = row_offsets[element_mask]
            signature_offsets = signature_offsets[element_mask]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH key per band of each signature. Each band is hashed with a different seed."""
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
    )
    for values in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = splitmix64_mix(keys + values)
    return keys.view(np.int64)
