"""64-bit hashes of words and word n-grams, deterministic across machines."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into an unsigned hash for each n-gram of ``ngram_size`` words."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + num_ngrams]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> _HALF_HASH_BITS
    return combined


def shingle_set(text: bytes, ngram_size: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the distinct shingles of a text as signed hashes in ascending order.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``ngram_size`` words produces one
    shingle, and a text without words produces none.
    """
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return np.empty(0, np.int64)
    shingles = np.sort(
        ngram_hashes(hashes, min(ngram_size, len(hashes))).view(np.int64)
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
