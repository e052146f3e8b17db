"""Binary codes by iterative quantisation (Gong and Lazebnik, 2011) and multi-index hashing (Norouzi et al., 2012)."""

from dataclasses import dataclass

import numpy as np

from dewlake.llm.arrays import sizes_to_offsets, concat_ranges

SUBSTRING_BITS = 16
_NUM_SUBSTRING_KEYS = 1 << SUBSTRING_BITS


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the sign bits of its centred and rotated components, packed into 16-bit substrings."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(
        cls, vectors: np.ndarray, num_bits: int, seed: int, num_iterations: int = 30
    ) -> "Quantiser":
        """Fit a rotation of the top principal components that minimises the binary quantisation error."""
        if num_bits <= 0 or num_bits % 64:
            raise ValueError("bits must be a positive multiple of 64")
        centre = np.median(vectors, axis=0)
        centred = vectors - centre
        centred /= np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ components
        cross_covariance = np.random.default_rng(seed).normal(
            size=(components.shape[1], num_bits)
        )
        for _ in range(num_iterations + 1):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(centre, components @ rotation)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint16
        )


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    word_pairs = zip(codes.view(np.uint64).T, query_code.view(np.uint64))
    return sum(
        np.bitwise_count(column ^ word).astype(np.int32) for column, word in word_pairs
    )


def pivot_distances(codes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per code and one column per pivot."""
    return np.stack([hamming_distances(codes, pivot) for pivot in pivots], axis=1)


def fit_pivots(
    codes: np.ndarray, max_pivots: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit up to `max_pivots` centroids to `codes` using k-majority clustering with farthest-first initialisation."""
    pivot_indices = [0]
    min_distances = hamming_distances(codes, codes[0])
    while len(pivot_indices) < max_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, hamming_distances(codes, codes[pivot_indices[-1]])
        )
    pivots = codes[pivot_indices]
    signs = 2.0 * np.unpackbits(codes.view(np.uint8), axis=1) - 1
    for _ in range(num_iterations):
        sign_sums = np.zeros((len(pivots), signs.shape[1]))
        np.add.at(sign_sums, pivot_distances(codes, pivots).argmin(axis=1), signs)
        pivots = np.packbits(sign_sums > 0, axis=1).view(np.uint16)
    return pivots


@dataclass(frozen=True)
class Cells:
    """A partitioning of codes by nearest pivot, with each cell's row count (`sizes`) and covering radius (`reaches`)."""

    pivots: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray

    def route(
        self, codes: np.ndarray, radius: int, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks with one row per code: the cells to probe, and which of those are primary.

        Primary cells are the nearest cells that together hold at least `min_rows` rows. By the triangle inequality, any
        other cell has no code within `radius` if the distance to its pivot exceeds either its covering radius plus
        `radius`, or the distance to the nearest pivot plus twice `radius`.
        """
        distances = pivot_distances(codes, self.pivots)
        order = np.argsort(distances, axis=1, kind="stable")
        is_primary = np.empty(distances.shape, bool)
        sizes = self.sizes[order]
        np.put_along_axis(
            is_primary, order, sizes.cumsum(axis=1) - sizes < min_rows, axis=1
        )
        is_in_range = distances <= radius + np.minimum(
            self.reaches, distances.min(axis=1, keepdims=True) + radius
        )
        return (is_primary | is_in_range) & (self.sizes > 0), is_primary


class SubstringTable:
    """An inverted index from the values of one substring to row indices."""

    def __init__(self, keys: np.ndarray) -> None:
        self.rows = np.argsort(keys, kind="stable")
        self.sizes = np.bincount(keys, minlength=_NUM_SUBSTRING_KEYS)
        self.starts, self.occupied = sizes_to_offsets(self.sizes), np.flatnonzero(
            self.sizes
        )

    def probe(self, key: int, flip_masks: np.ndarray, radius: int) -> np.ndarray:
        """Return rows within `radius` bits of `key`, scanning `flip_masks` or the stored keys, whichever is smaller."""
        if len(flip_masks) < len(self.occupied):
            keys = key ^ flip_masks
        else:
            keys = self.occupied.compress(
                np.bitwise_count(self.occupied ^ key) <= radius
            )
        return self.rows[concat_ranges(self.starts[keys], self.sizes[keys])]


class MultiIndex:
    """An index for Hamming range search, with one lookup table per code substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = [SubstringTable(keys) for keys in codes.T]
        popcounts = np.bitwise_count(np.arange(_NUM_SUBSTRING_KEYS))
        self.flips = np.argsort(popcounts, kind="stable")
        self.flips_within = np.cumsum(np.bincount(popcounts))

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance `radius` of `query_code`.

        The smallest out-of-range distance, `radius + 1`, is split into per-substring thresholds. By the pigeonhole
        principle, any code in range is below the threshold in at least one substring, so only those keys are probed.
        """
        is_candidate = np.zeros(len(self.codes), bool)
        for i, (table, key) in enumerate(
            zip(self.tables[: radius + 1], query_code.tolist())
        ):
            substring_radius = min((radius - i) // len(self.tables), SUBSTRING_BITS)
            is_candidate[
                table.probe(
                    key,
                    self.flips[: self.flips_within[substring_radius]],
                    substring_radius,
                )
            ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self.codes.take(candidates, axis=0), query_code) <= radius
        ]
