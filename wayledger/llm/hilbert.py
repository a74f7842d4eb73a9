"""Shifted Hilbert curves over random projections of a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wayledger.llm.logistic import sigmoid

_KEY_BITS = 60
# Scaling its input by this factor makes the sigmoid approximate the standard normal CDF.
_NORMAL_SLOPE = 1.702
# Maximum shift of a curve's grid along each axis, in standard deviations.
_LARGEST_SHIFT = 0.25


def compute_hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (Skilling, AIP Conf. Proc. 707, 2004).

    `cells` has one row per axis, with `bits` bits per coordinate and at most 63 bits in total.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Invert the first axis's low bits in an upper half; otherwise swap them with this axis.
            is_upper = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the index.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve projection `axes` and grid `shifts`, applied to centred vectors."""

    centre: np.ndarray
    axes: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve."""
        bits = min(_KEY_BITS // self.axes.shape[1], 30)
        centred, indices = (vectors - self.centre).T, []
        for axes, shifts in zip(self.axes, self.shifts, strict=True):
            # Use narrower cells in dense regions so that points are distributed roughly evenly.
            uniform = sigmoid(
                _NORMAL_SLOPE * np.nan_to_num(axes @ centred + shifts[:, None])
            )
            indices.append(
                compute_hilbert_index(np.minimum(uniform * 2**bits, 2**bits - 1), bits)
            )
        return np.column_stack(indices)


def fit_curves(
    sample: np.ndarray, n_curves: int, n_dims: int, seed: int
) -> HilbertCurves:
    """Draw random orthogonal axes and a shift for each curve, scaled to the sample's spread."""
    rng = np.random.default_rng(seed)
    n_dims = min(n_dims, sample.shape[1], _KEY_BITS)
    axes = np.linalg.qr(rng.normal(size=(n_curves, sample.shape[1], n_dims))).Q.mT
    # Use the median and MAD so that a few outliers don't force all other vectors into one cell.
    centre = np.median(sample, axis=0)
    scale = 1.4826 * np.median(
        np.abs(axes @ (sample - centre).T), axis=2, keepdims=True
    )
    shifts = rng.uniform(-_LARGEST_SHIFT, _LARGEST_SHIFT, (n_curves, n_dims))
    return HilbertCurves(centre, axes / np.where(scale > 0, scale, 1), shifts)
