"""Word shingle sets as sorted 64-bit hashes, and blocking keys that similar sets are guaranteed to share."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from karvan.errors import ConfigurationError
from karvan.llm.texts import segment_ids, split_words, segment_offsets

# A blocking key's lowest bits store its level: the set was hashed into 2**level buckets.
LEVEL_MASK = 31


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent``, over sets of shingles of ``shingle_words`` words each."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ConfigurationError(
                "A shingle needs a word, and a similarity lies above 0 and up to 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each ASCII-lowercased text's distinct shingle hashes. Any text with a word gets at least one."""
        vocabulary, codes, counts = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[codes]
        remaining_words = np.cumsum(counts)[segment_ids(counts)] - np.arange(
            len(word_hashes)
        )
        shingles = _splitmix64_finalize(word_hashes)
        for offset in range(1, self.shingle_words):
            extended = _splitmix64_finalize(shingles[:-offset] + word_hashes[offset:])
            np.copyto(
                shingles[:-offset], extended, where=remaining_words[:-offset] > offset
            )
        starts = segment_offsets(counts)
        lengths = np.maximum(counts - self.shingle_words + 1, counts > 0)
        return [
            _deduplicate_sorted(shingles[start:end])
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]

    def meeting_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's blocking keys. Similar sets always share some, while unrelated sets rarely do.

        Similar sets differ in at most ``d`` shingles. When hashed into ``g`` buckets, at most ``d`` buckets differ,
        so ``k`` of the first ``d + k`` match in any fixed order. Here ``k`` is ``ceil(g / 4)``. Each key is a bucket's
        checksum, with the largest buckets first. The bucket count depends on the smaller set's size, so keys are
        generated for every level that a similar set of equal or smaller size may use.
        """
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
        keys = [prefix_sums[:0]]
        for level in (
            range(self._level(min_match_size), self._level(size) + 1) if size else ()
        ):
            bucket_mins = np.arange(1 << level, dtype=np.uint64) << np.uint64(
                64 - level
            )
            bounds = np.append(np.searchsorted(shingles, bucket_mins), size)
            checksums = (
                prefix_sums[bounds[1:]] - prefix_sums[bounds[:-1]] + bucket_mins
            ) & ~np.uint64(LEVEL_MASK) | level
            largest_first = np.lexsort((checksums, bounds[:-1] - bounds[1:]))
            keys.append(
                checksums[
                    largest_first[
                        : self._differences(size) + max(1, len(bucket_mins) // 4)
                    ]
                ]
            )
        return np.concatenate(keys)

    def _differences(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent

    def _level(self, size: int) -> int:
        """Return the lowest level with at least ``d + k`` buckets."""
        max_differences = self._differences(size)
        return max(max_differences, -(-max_differences * 4 // 3) - 1).bit_length()


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
