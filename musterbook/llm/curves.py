"""Shifted Hilbert curves over random projections, for maximum inner product search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from musterbook.llm.training import sigmoid

NUM_AXES = 15
BITS_PER_AXIS = 4

# Number of equal-frequency cells per curve. Window radii are measured in these cells.
_NUM_CELLS = 256
_WINDOW_RADII = (0, 1, 2, 4, 8, 16, 32, 64)
_TRIAL_NON_NEIGHBOURS = 8


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index (at most 63 bits) of each column of grid coordinates.

    Based on Skilling, "Programming the Hilbert curve", 2004.
    """
    coords = coords.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in coords:
            reflect = (axis >> level) & 1
            swap_bits = (coords[0] ^ axis) & (low_mask * (1 - reflect))
            coords[0] ^= swap_bits | (low_mask * reflect)
            axis ^= swap_bits
    keys = np.zeros(coords.shape[1], np.int64)
    parity = 0
    for level in range(bits - 1, -1, -1):
        digit = np.zeros(len(keys), np.min_scalar_type(-(2 ** len(coords))))
        for axis in (coords >> level) & 1:
            parity = parity ^ axis
            digit += digit + parity
        keys = keys << len(coords) | digit
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own projection and grid shift.

    Vectors are first lifted onto a unit sphere with one extra dimension, which reduces maximum
    inner product search to nearest neighbour search.
    """

    max_norm: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, num_curves: int) -> HilbertCurves:
        """Generate random curves, then centre and scale their grids on a sample of the vectors."""
        rng = np.random.default_rng(0)
        lifted = _lift_to_unit_sphere(sample / max_norm)
        gaussian_matrices = rng.normal(
            size=(num_curves, max(lifted.shape[1], NUM_AXES), NUM_AXES)
        )
        projections = np.linalg.qr(gaussian_matrices)[0][:, : lifted.shape[1]]
        projections /= np.maximum(
            (lifted @ projections).std(axis=1, keepdims=True), 1e-6
        )
        shifts = rng.uniform(-0.25, 0.25, (num_curves, NUM_AXES)) - (
            lifted @ projections
        ).mean(axis=1)
        return cls(max_norm, projections, shifts)

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return self.projections.shape[1] - 1

    def first(self, num_curves: int) -> HilbertCurves:
        """Return the first ``num_curves`` curves."""
        return HilbertCurves(
            self.max_norm, self.projections[:num_curves], self.shifts[:num_curves]
        )

    def keys(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return the Hilbert key of each vector, with one row per curve."""
        scale = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if as_queries
            else self.max_norm
        )
        lifted = _lift_to_unit_sphere(vectors / scale)
        grid_size = 2**BITS_PER_AXIS
        keys = []
        column_vectors = lifted.T.astype(np.float32, order="C")
        for projection, shift in zip(
            np.float32(self.projections), np.float32(self.shifts)
        ):
            # sigmoid(1.7 * x) approximates the normal CDF, so normal values fill the grid almost uniformly.
            coords = grid_size * sigmoid(
                1.7 * (projection.T @ column_vectors + shift[:, None])
            )
            keys.append(
                compute_hilbert_keys(
                    np.minimum(coords, grid_size - 1).astype(np.int8), BITS_PER_AXIS
                )
            )
        return np.stack(keys)


@dataclass(frozen=True)
class QueryWindows:
    """Per-curve search windows around a query, combined by voting to select candidates.

    ``cuts`` holds the boundaries that split each curve's keys into cells. A window extends ``reach``
    cells on either side of the query's cell and casts one vote for each vector it contains. A vector
    needs at least ``min_votes`` votes to become a candidate.
    """

    cuts: np.ndarray
    reach: int
    min_votes: int

    @classmethod
    def fit(
        cls,
        sample_keys: np.ndarray,
        query_keys: np.ndarray,
        neighbour_keys: np.ndarray,
        recall: float,
    ) -> QueryWindows:
        """Choose the windows that meet the target ``recall`` with the fewest sample candidates.

        All three arrays have one row per curve. Each column of ``neighbour_keys`` is a true
        neighbour of the corresponding column of ``query_keys``.
        """
        cuts = np.sort(sample_keys)[
            :, np.arange(1, _NUM_CELLS) * sample_keys.shape[1] // _NUM_CELLS
        ]
        full_range = cls(cuts, _NUM_CELLS, 0)
        if not neighbour_keys.size:
            return full_range
        query_cells = full_range.cells(query_keys).astype(np.int16)
        sample_cells = full_range.cells(sample_keys)
        negative_cells = np.random.default_rng(0).choice(
            sample_cells, (_TRIAL_NON_NEIGHBOURS, len(query_cells.T)), axis=1
        )
        neighbour_dists = np.abs(full_range.cells(neighbour_keys) - query_cells)
        negative_dists = np.abs(negative_cells - query_cells[:, None])
        trials = []
        for radius in _WINDOW_RADII:
            votes = (neighbour_dists <= radius).sum(axis=0)
            min_votes = int(np.quantile(votes, max(1 - recall, 0), method="lower"))
            trials.append(
                (
                    np.mean((negative_dists <= radius).sum(axis=0) >= min_votes),
                    radius,
                    min_votes,
                )
            )
        return cls(cuts, *min(trials)[1:])

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the cell index of each key, with one row per curve."""
        return np.array(
            [np.searchsorted(*cuts_and_keys) for cuts_and_keys in zip(self.cuts, keys)],
            np.uint8,
        )

    def votes(
        self, query_keys: np.ndarray, vector_keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each query, yield the number of its windows that contain each vector."""
        query_cells = self.cells(query_keys).T[:, :, None].astype(int)
        vector_cells = self.cells(vector_keys)
        lows, highs = np.uint8(
            np.clip(
                [query_cells - self.reach, query_cells + self.reach], 0, _NUM_CELLS - 1
            )
        )
        offsets = np.empty_like(vector_cells)
        in_window = np.empty(vector_cells.shape, bool)
        for low, span in zip(lows, highs - lows):
            np.less_equal(
                np.subtract(vector_cells, low, out=offsets), span, out=in_window
            )
            yield in_window.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(vector_cells))
            )


def _lift_to_unit_sphere(scaled_vectors: np.ndarray) -> np.ndarray:
    extra_coord = np.sqrt(np.maximum(1 - (scaled_vectors**2).sum(axis=1), 0))
    return np.column_stack([scaled_vectors, extra_coord])
