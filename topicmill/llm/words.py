"""Word tokenization on ASCII whitespace, and word and n-gram hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from topicmill.llm.batches import sizes_to_offsets, split_bytes, flatten_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes[bounds[i]:bounds[i + 1]]` are the `vocabulary` indices of text i's words."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order, after ASCII lowercasing."""
        lowercased = map(bytes.lower, self.vocabulary)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(self.vocabulary)
        )[self.codes]


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split non-null `texts` into words on ASCII whitespace."""
    data, text_bounds = flatten_texts(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = split_bytes(
        data[in_word], sizes_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(
        vocabulary, words.indices.to_numpy(), np.searchsorted(starts, text_bounds)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of `n` consecutive `hashes`, or an empty array if there are fewer than `n`."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count] + n
    for shift in range(1, n):
        combined = combined * 0x9E3779B97F4A7C15 + hashes[shift : shift + count]
    return splitmix64_mix(combined)
