"""Shifted Hilbert curves over random projections of a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60
_MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one cell per column (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves with independent projection axes and shifts.

    Neighbours that are far apart on one curve are likely to be close on another.
    """

    centre: np.ndarray
    axes: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_curves: int, dimensions: int, seed: int
    ) -> HilbertCurves:
        """Fit ``n_curves`` curves, each on ``dimensions`` orthogonal axes scaled to the sample."""
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        shape = (n_curves, sample.shape[1], min(dimensions, sample.shape[1], _KEY_BITS))
        axes = np.linalg.qr(rng.standard_normal(shape)).Q
        scale = np.quantile(
            np.abs((sample - centre) @ axes), 0.75, axis=1, keepdims=True
        )
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (n_curves, shape[2]))
        return cls(centre, axes / np.where(scale > 0, scale, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per curve and one column per vector."""
        bits = min(_KEY_BITS // self.axes.shape[2], 30)
        keys = []
        for axes, shift in zip(self.axes, self.shifts):
            # tanh distributes vectors roughly evenly across cells and keeps them within the grid.
            normalized = (np.tanh((vectors - self.centre) @ axes + shift) + 1) / 2
            cells = np.minimum(normalized * 2**bits, 2**bits - 1)
            keys.append(hilbert_keys(np.ascontiguousarray(cells.T), bits))
        return np.array(keys)
