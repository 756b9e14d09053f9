"""Word shingle sets and MinHash signatures, computed for a batch of texts within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import iter_bounded_slices, to_byte_buffer, hash_words

NUM_PERMUTATIONS = 128
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _shingle_slice(texts: pa.Array, width: int) -> list[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    word_counts = pc.list_value_length(words).to_numpy()
    # Zero-pad each text so that texts shorter than the shingle width still produce one shingle.
    pad_offsets = np.arange(len(word_counts)) * (width - 1)
    padded = np.zeros(word_counts.sum() + len(word_counts) * (width - 1), np.uint64)
    padded[np.arange(word_counts.sum()) + np.repeat(pad_offsets, word_counts)] = (
        hash_words(words.flatten())
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles = shingles * _GOLDEN_GAMMA + padded[offset : offset + len(shingles)]
    starts = np.cumsum(word_counts) - word_counts + pad_offsets
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    ends = starts + np.maximum(word_counts - width + 1, 1) * has_words
    return [
        _deduplicate(shingles[start:end]) for start, end in np.c_[starts, ends].tolist()
    ]


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    return [
        shingles
        for chunk in iter_bounded_slices(texts)
        for shingles in _shingle_slice(texts[chunk], width)
    ]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_permutations: int = NUM_PERMUTATIONS
) -> np.ndarray:
    """Return a MinHash signature per set, keeping 16 bits of the minimum under each permutation.

    The probability that two signatures match at a position is the Jaccard similarity of their
    sets. An empty set gets an all-zero signature.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_nonempty = sizes > 0
    starts = np.cumsum(sizes) - sizes
    hashes = (mix64(np.concatenate(shingle_sets)) >> 32).astype(np.uint32) | 1
    signatures = np.zeros((len(shingle_sets), num_permutations), np.uint16)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(
        mix64(np.arange(num_permutations, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[is_nonempty, i] = (
            np.minimum.reduceat(permuted, starts[is_nonempty]) >> 1
        )
    return signatures


def unpack_signatures(signatures: pa.Array) -> np.ndarray:
    """Deserialize binary signatures into a matrix with one signature per row."""
    return to_byte_buffer(signatures)[0].view(np.uint16).reshape(-1, NUM_PERMUTATIONS)


class ShingleSets:
    """The full shingle sets of a task's texts, indexed for one-to-many comparison."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._is_marked = np.zeros(len(distinct_shingles), bool)

    def similarities(
        self, query_index: int, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Return the query's exact Jaccard similarity to each candidate. Sets must be non-empty."""
        sizes = self._sizes[candidate_indices]
        self._is_marked[self._sets[query_index]] = True
        in_query = self._is_marked[
            np.concatenate([self._sets[i] for i in candidate_indices.tolist()])
        ]
        self._is_marked[self._sets[query_index]] = False
        intersection_sizes = np.add.reduceat(
            in_query, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return intersection_sizes / (
            self._sizes[query_index] + sizes - intersection_sizes
        )
