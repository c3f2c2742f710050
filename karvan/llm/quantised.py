"""Int8 quantisation of unit vectors, and cosine similarity candidate search with no false negatives.

A unit vector is ``scale * codes + residual``, and ``error`` is the residual's L2 norm. By the Cauchy-Schwarz
inequality, the dot product of two quantised vectors differs from their cosine by at most ``e1 + e2 + e1 * e2``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TILE_ROWS = 1024

# Margin for floating-point error in the upper bound, which is partly computed in single precision.
_ROUNDING = 1e-5
_GATHERED_NUMBERS = 1 << 20


class Quantised(NamedTuple):
    """Quantised vectors of equal dimension, with one row of ``codes``, one scale and one error per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def tiles(self) -> Iterator[tuple[int, "Quantised"]]:
        """Yield (row offset, tile) pairs, with codes cast to a float type wide enough for exact dot products."""
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        for start in range(0, len(self.codes), TILE_ROWS):
            rows = slice(start, start + TILE_ROWS)
            yield start, Quantised(
                self.codes[rows].astype(exact_dtype),
                self.scales[rows],
                self.errors[rows],
            )


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast finite, non-zero rows to float64 and scale each by a power of two so that squaring can't overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> Quantised:
    """L2-normalise finite, non-zero rows and quantise them to int8."""
    normalised = rescale(vectors)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    scales = np.abs(normalised).max(axis=1) / 127
    codes = np.rint(normalised / scales[:, None]).astype(np.int8)
    return Quantised(
        codes, scales, np.linalg.norm(normalised - codes * scales[:, None], axis=1)
    )


def iter_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per pair of tiles, the row indices of the pairs whose cosine similarity may reach the threshold.

    In a self-join (``left is right``), each pair is emitted once, with the smaller index first.
    """
    for left_start, left_tile in left.tiles():
        for right_start, right_tile in right.tiles():
            if left is right and right_start < left_start:
                continue
            dots = left_tile.codes @ right_tile.codes.T
            dots *= right_tile.scales.astype(dots.dtype)
            row_bounds = _upper_bound(
                dots.max(axis=1) * left_tile.scales,
                left_tile.errors,
                right_tile.errors.max(),
            )
            rows = np.flatnonzero(row_bounds >= threshold)
            bounds = _upper_bound(
                dots[rows] * left_tile.scales[rows, None],
                left_tile.errors[rows, None],
                right_tile.errors,
            )
            match_rows, match_columns = np.nonzero(bounds >= threshold)
            i = rows[match_rows] + left_start
            j = match_columns + right_start
            yield (i[i < j], j[i < j]) if left is right else (i, j)


def _upper_bound(
    dot_product: np.ndarray, left_error: np.ndarray, right_error: np.ndarray
) -> np.ndarray:
    return dot_product + left_error + right_error + left_error * right_error + _ROUNDING


def compute_cosines(
    vectors: np.ndarray,
    sq_norms: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute the cosine similarity of row pairs using precomputed squared norms, in batches to bound memory."""
    dots = np.empty(len(left_idx))
    batch_size = max(1, _GATHERED_NUMBERS // vectors.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum(
            "ij,ij->i", vectors[left_idx[batch]], vectors[right_idx[batch]]
        )
    return dots / np.sqrt(sq_norms[left_idx] * sq_norms[right_idx])
