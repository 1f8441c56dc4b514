"""Shingling, MinHash postings, and an inverted-index similarity join over the shingle sets of one block."""

from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicmill.llm.batches import (
    sizes_to_offsets,
    distinct,
    flatten_lists,
    concat_ranges,
)
from topicmill.llm.words import ngram_hashes, splitmix64_mix, tokenize

# MinHash signature length. A posting encodes a MinHash value with its permutation index in the low bits.
NUM_PERMUTATIONS = 128
# Maximum probability that a pair exactly at the similarity threshold has too few collisions to be compared.
FALSE_NEGATIVE_RATE = 1e-9
SHINGLES_PER_STEP = 512
MULTIPLIERS = (splitmix64_mix(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1)[
    :, None
]


class Threshold(NamedTuple):
    """The minimum Jaccard similarity (`percent`) for a match and the minimum MinHash `collisions` for a candidate."""

    percent: int
    collisions: int

    @classmethod
    def at(cls, percent: int) -> "Threshold":
        """Build a threshold that misses a similar pair with probability at most `FALSE_NEGATIVE_RATE`."""
        if not 25 <= percent <= 100:
            raise ValueError("The similarity must be between 25 and 100 percent")
        p, n = percent / 100, NUM_PERMUTATIONS
        binomial_cdf = np.cumsum(
            [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return cls(
            percent, int(np.searchsorted(binomial_cdf, FALSE_NEGATIVE_RATE, "right"))
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text shorter than `shingle_words` is one shingle."""
    words = tokenize(texts)
    hashes = words.hashes()
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield distinct(
            ngram_hashes(hashes[start:stop], max(min(shingle_words, stop - start), 1))
        )


def postings(shingles: np.ndarray) -> np.ndarray:
    """Encode a set's MinHash signature as (value, permutation index) postings. An empty set has no postings."""
    chunk_starts = range(0, len(shingles), SHINGLES_PER_STEP)
    if not chunk_starts:
        return shingles
    signature = np.min(
        [
            (MULTIPLIERS * shingles[i : i + SHINGLES_PER_STEP]).min(axis=1)
            for i in chunk_starts
        ],
        axis=0,
    )
    return signature * NUM_PERMUTATIONS + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)


def find_block_components(block: pa.RecordBatch, threshold: Threshold) -> np.ndarray:
    """Merge similar sets in `block` and return each set's label: the smallest `component` it is connected to.

    The `postings` column holds only postings shared with other sets, rarest first. This allows prefix filtering:
    a set with enough collisions must appear in one of the rarest posting lists, so only those are merged, and the
    long lists are only probed for the resulting candidates. Pairs from the same `batch` have already been compared.
    Pairs in the same component are skipped too, so a large cluster of near-duplicates costs about one comparison
    per set.
    """
    sets = _ShingleSets(block["shingles"], threshold.percent)
    values, offsets = flatten_lists(block["postings"])
    set_indices = np.repeat(np.arange(len(block)), np.diff(offsets))
    perm_indices = values % NUM_PERMUTATIONS
    list_ids = pa.array(values).dictionary_encode().indices.to_numpy()
    inverted_index = set_indices[np.argsort(list_ids, kind="stable")]
    list_sizes = np.bincount(list_ids)
    list_starts = sizes_to_offsets(list_sizes)
    signatures = np.full((len(block), NUM_PERMUTATIONS), -1, np.int32)
    signatures[set_indices, perm_indices] = list_ids

    components = block["component"].to_numpy().copy()
    batches = block["batch"].to_numpy()
    for probe in np.flatnonzero(sets.linkable)[1:]:
        start, stop = offsets[probe], offsets[probe + 1]
        prefix_stop = stop - threshold.collisions + 1
        prefix_lists = list_ids[start:prefix_stop]
        suffix_perms = perm_indices[prefix_stop:stop]
        collisions = np.bincount(
            inverted_index[
                concat_ranges(list_starts[prefix_lists], list_sizes[prefix_lists])
            ]
        )[:probe]
        candidates = np.flatnonzero(collisions)
        candidates = candidates[
            (components[candidates] != components[probe])
            & (batches[candidates] != batches[probe])
        ]
        collisions = collisions[candidates] + (
            signatures[candidates][:, suffix_perms] == signatures[probe, suffix_perms]
        ).sum(axis=1)
        candidate_order = np.argsort(-collisions, kind="stable")[
            : np.count_nonzero(collisions >= threshold.collisions)
        ]
        candidates = candidates[candidate_order]
        chunk_size = 1
        while len(candidates):
            merged_labels = np.append(
                components[sets.similar(probe, candidates[:chunk_size])],
                components[probe],
            )
            components[np.isin(components, merged_labels)] = merged_labels.min()
            candidates = candidates[chunk_size:]
            candidates = candidates[components[candidates] != components[probe]]
            chunk_size = 8 * chunk_size
    return components


class _ShingleSets:
    """The full shingle sets of a block, used to verify candidate pairs by exact Jaccard similarity."""

    def __init__(self, shingles: pa.Array, percent: int):
        hashes, offsets = flatten_lists(shingles)
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        # A shingle that occurs in only one set of the block cannot contribute to any intersection.
        is_shared = (np.bincount(codes) > 1)[codes]
        self._codes = codes[is_shared]
        self._bounds = sizes_to_offsets(is_shared)[offsets]
        self._sizes, self._shared, self._percent = (
            np.diff(offsets),
            np.diff(self._bounds),
            percent,
        )
        self._marks = np.zeros(len(codes), bool)
        self.linkable = 100 * self._shared >= percent * self._sizes

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose Jaccard similarity with set `probe` meets the threshold."""
        candidates = candidates[
            self._reaches(
                probe,
                candidates,
                np.minimum(self._shared[candidates], self._shared[probe]),
            )
        ]
        probe_codes = self._codes[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._shared[candidates]
        self._marks[probe_codes] = True
        cumulative_matches = sizes_to_offsets(
            self._marks[self._codes[concat_ranges(self._bounds[candidates], sizes)]]
        )
        self._marks[probe_codes] = False
        return candidates[
            self._reaches(
                probe, candidates, np.diff(cumulative_matches[sizes_to_offsets(sizes)])
            )
        ]

    def _reaches(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sizes[probe] + self._sizes[candidates] - overlaps
        )
