"""Hashing helpers for the words and word n-grams of a text."""

import numpy as np
import xxhash

_MAX_NGRAM_LENGTH = 256
_WEIGHTS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) | 1 for n in range(_MAX_NGRAM_LENGTH)],
    np.uint64,
)


def hash_ngrams(words: list[bytes], length: int) -> np.ndarray:
    """Return a signed 64-bit hash per n-gram of ``length`` words. Requires at least one n-gram."""
    if not 0 < length <= min(len(words), _MAX_NGRAM_LENGTH):
        raise ValueError(f"cannot hash runs of {length} out of {len(words)} words")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return mix64(np.correlate(hashes, _WEIGHTS[:length], "valid"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that keeps sums of hashes from cancelling."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which for numbers is much faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]
