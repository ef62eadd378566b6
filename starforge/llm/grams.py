"""Text normalization and n-gram hashing on NumPy arrays."""

import sys
import unicodedata

import numpy as np

SPACE = ord(" ")

# Unicode planes from this code point up contain only uncased ideographs, tags and private-use characters.
_CASED_PLANES_END = 0x20000
# 2^64 divided by the golden ratio: an odd multiplier that spreads small differences into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TextNormalizer:
    """Lowercases text and collapses each run of characters other than letters, marks and digits into one space."""

    def __init__(self) -> None:
        self._table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._table[:_CASED_PLANES_END] = [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LMN"
                else SPACE
            )
            for character in map(chr, range(_CASED_PLANES_END))
        ]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized, trimmed code points and their offsets in `text`."""
        points = self._table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        keep_mask = points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        offsets = keep_mask.nonzero()[0]
        if len(offsets) and points[offsets[-1]] == SPACE:
            offsets = offsets[:-1]
        return points.take(offsets), offsets


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `length` values. The high bits are the best distributed."""
    hashes = values.astype(np.uint64)
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, hashed_length, 2**64))
            + hashes[step:]
        )
        hashed_length += step
    return hashes * np.uint64(_HASH_MULTIPLIER)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = lengths.cumsum()
    return (starts - ends + lengths).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )
