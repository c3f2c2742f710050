"""An R-tree over count vectors, for finding candidate pairs of sets that may meet a Jaccard similarity threshold.

A set's elements are hashed into buckets, and the per-bucket counts form its count vector. Within a bucket, two sets
share at most the smaller of their counts, so the sum of element-wise minima is an upper bound on their overlap. The
same sum against a bounding box's upper corner bounds the overlap with every point in the box. Elements unique to one
set can be excluded from the counts, which makes the bounds much tighter for large sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from karvan.llm.texts import segment_ids, segment_sums

GROUPS = 256
LEAF_POINTS = 32
FAN_OUT = 4


def build_count_vectors(
    hashes: np.ndarray, sizes: np.ndarray, num_buckets: int = GROUPS
) -> np.ndarray:
    """Build one count vector per set from the flattened element hashes, using the smallest dtype that fits."""
    counts = np.bincount(
        segment_ids(sizes) * num_buckets + hashes % num_buckets,
        minlength=len(sizes) * num_buckets,
    )
    return counts.reshape(-1, num_buckets).astype(
        np.min_scalar_type(counts.max(initial=0))
    )


def filter_shared_elements(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop elements that occur in only one set, and return the remaining flattened hashes and set sizes."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(codes) > 1)[codes]
    return hashes[is_shared], segment_sums(is_shared, sizes)


def is_similar(overlap, left_size, right_size, percent: int):
    """Check whether sets with the given sizes and overlap have a Jaccard similarity of at least ``percent``."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


@dataclass(frozen=True)
class _Box:
    upper: np.ndarray
    least_size: int
    greatest_size: int
    children: list["_Box"]
    members: np.ndarray


class CountTree:
    """An R-tree bulk-loaded top-down. Each box is split on its highest-variance axis, with set size as an extra axis."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, indices: np.ndarray):
        """Index the rows of ``points`` at ``indices``, which must be non-empty. ``sizes`` are unfiltered set sizes."""
        self._points, self._sizes = points, sizes
        self._root = self._pack(indices)

    def _pack(self, indices: np.ndarray) -> _Box:
        points = self._points[indices]
        sizes = self._sizes[indices]
        children = []
        if len(indices) > LEAF_POINTS:
            coords = np.column_stack([sizes, points])
            sorted_indices = indices[
                np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")
            ]
            num_children = min(FAN_OUT, -(-len(indices) // LEAF_POINTS))
            children = [
                self._pack(chunk)
                for chunk in np.array_split(sorted_indices, num_children)
            ]
        return _Box(points.max(axis=0), sizes.min(), sizes.max(), children, indices)

    def leaves_within_reach(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf reached, yield the indices of the probe rows that weren't pruned and of the leaf's rows."""
        stack = [(self._root, probes)]
        while stack:
            box, probes = stack.pop()
            bounds = np.minimum(self._points[probes], box.upper).sum(
                axis=1, dtype=np.int64
            )
            bounds = np.minimum(bounds, box.greatest_size)
            probes = probes[
                is_similar(
                    bounds,
                    self._sizes[probes],
                    np.maximum(box.least_size, bounds),
                    percent,
                )
            ]
            if len(probes) and box.children:
                stack += [(child, probes) for child in box.children]
            elif len(probes):
                yield probes, box.members

    def survivors(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's candidate (probe row, indexed row) pairs whose similarity bound is at least ``percent``."""
        for leaf_probes, members in self.leaves_within_reach(probes, percent):
            minima = np.minimum(self._points[leaf_probes, None], self._points[members])
            bounds = minima.sum(axis=2, dtype=np.uint32).astype(np.int64)
            candidates = np.nonzero(
                is_similar(
                    bounds,
                    self._sizes[leaf_probes, None],
                    self._sizes[members],
                    percent,
                )
            )
            yield leaf_probes[candidates[0]], members[candidates[1]]
