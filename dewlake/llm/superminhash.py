"""Shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

import math

import numpy as np
import pyarrow as pa

from dewlake.llm.arrays import distinct, sizes_to_segment_ids, splitmix64
from dewlake.llm.words import GOLDEN_GAMMA, ngram_hashes, tokenize_whitespace

_UNSET = np.iinfo(np.uint64).max
_TARGET_SIGNATURE_LENGTH = 160


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes. Shorter texts yield one, or none if blank."""
    words = tokenize_whitespace(texts)
    shingles = ngram_hashes(words.hashes, width)
    offsets = words.bounds.tolist()
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a `num_slots`-value signature per set. A slot's collision probability equals the Jaccard similarity.

    Each element generates its own permutation of the slots and hashes to j plus a random fraction in its j-th slot;
    each slot keeps the minimum. An element ranks first in only one slot, so slots tend to select different elements,
    which gives lower variance than standard MinHash. Each Fisher-Yates step is vectorized across all elements, and a
    set exits early once all its slots are filled, since later values can only be higher.
    """
    signatures = np.full((len(sets), num_slots), _UNSET)
    elements = np.concatenate(sets)
    set_ids = sizes_to_segment_ids([len(members) for members in sets])
    active_sets = np.arange(len(sets))
    permutations = None
    for rank in range(num_slots):
        hashes = splitmix64(elements + (rank * GOLDEN_GAMMA) % 2**64)
        slots = swap_indices = rank + ((hashes >> 32) * (num_slots - rank) >> 32).view(
            np.int64
        )
        if rank:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )

        active_sets = active_sets[signatures[active_sets].max(axis=1) == _UNSET]
        is_active = np.isin(set_ids, active_sets, kind="table")
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank:
            row_offsets = row_offsets[is_active]
        else:
            # Large sets finish in the first iteration, so permutations are only allocated for small sets.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * num_slots
            permutations[row_offsets + swap_indices[is_active]] = 0
    return signatures


def choose_bands(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return an LSH band count and width whose false negative rate at `similarity` is at most `miss_rate`.

    Uses the widest bands that fit a 160-slot signature, since wider bands produce fewer false positives.
    """

    def required_bands(width: int) -> int:
        return (
            1
            if similarity == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**width)))
        )

    width = max(
        (
            width
            for width in range(1, 17)
            if required_bands(width) * width <= _TARGET_SIGNATURE_LENGTH
        ),
        default=1,
    )
    return required_bands(width), width


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature, salted by position so that different bands get different keys."""
    slot_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        splitmix64(signatures + slot_salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
