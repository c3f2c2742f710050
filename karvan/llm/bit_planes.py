"""Bit-plane encoding of integer vectors, for computing dot products with bitwise AND and popcount.

Plane ``p`` holds bit ``p`` of every component in two's complement, packed 64 components per word. A vector is the
weighted sum of its planes, where plane ``p`` has weight ``2 ** p``, negated for the sign plane. The dot product of
two vectors is therefore the sum, over all pairs of planes, of both weights times the popcount of the planes' AND.
"""

from typing import NamedTuple

import numpy as np

WORD_BITS = 64


class BitPlanes(NamedTuple):
    """Packed vectors. ``words`` has shape (planes, vectors, words), with the fewest planes that fit every component."""

    words: np.ndarray

    @classmethod
    def pack(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack the rows of a matrix of int64 values or arbitrary-precision Python integers."""
        depth = (
            int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
        )
        bits = np.zeros(
            (depth, len(vectors), -(-vectors.shape[1] // WORD_BITS) * WORD_BITS),
            np.uint8,
        )
        for plane in range(depth):
            bits[plane, :, : vectors.shape[1]] = vectors >> plane & 1
        return cls(np.packbits(bits, axis=2, bitorder="little").view("<u8"))

    @property
    def weights(self) -> list[int]:
        *unsigned, sign = (1 << plane for plane in range(len(self.words)))
        return [*unsigned, -sign]

    def dots(self, other: "BitPlanes") -> np.ndarray:
        """Return pairwise dot products, with a row per vector in ``self`` and a column per vector in ``other``."""
        return self._products(other, self.words[:, :, None], other.words[:, None])

    def squared_norms(self) -> np.ndarray:
        return self._products(self, self.words, self.words)

    def squared_distances(self, other: "BitPlanes") -> np.ndarray:
        return (
            self.squared_norms()[:, None] - 2 * self.dots(other) + other.squared_norms()
        )

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Sum the vectors selected by ``mask`` as Python integers, zero-padded to a word boundary."""
        bits = np.unpackbits(
            np.ascontiguousarray(self.words[:, mask]).view(np.uint8),
            axis=2,
            bitorder="little",
        )
        return np.array(self.weights, object) @ bits.sum(
            axis=1, dtype=np.uint32
        ).astype(object)

    def _products(
        self, other: "BitPlanes", left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        # Accumulate plane pairs with the same power of two first, so the counts can stay in int32.
        shape = np.broadcast_shapes(left.shape[1:-1], right.shape[1:-1])
        by_power = np.zeros((len(left) + len(right) - 1, *shape), np.int32)
        for i, left_weight in enumerate(self.weights):
            for j, right_weight in enumerate(other.weights):
                popcounts = np.bitwise_count(left[i] & right[j]).sum(
                    axis=-1, dtype=np.int32
                )
                by_power[i + j] += (
                    popcounts if left_weight * right_weight > 0 else -popcounts
                )

        max_distance = self.words.shape[2] * WORD_BITS << 2 * max(len(left), len(right))
        products = np.zeros(shape, np.int64 if max_distance < 2**63 else object)
        for counts in by_power[::-1]:
            products = 2 * products + counts.astype(products.dtype)
        return products


def floor_to_integers(values: np.ndarray) -> np.ndarray:
    """Floor finite doubles to int64, falling back to Python integers if any value is too large."""
    values = np.floor(values)
    return (
        values.astype(np.int64)
        if np.abs(values).max(initial=0) < 2.0**62
        else np.frompyfunc(int, 1, 1)(values)
    )
