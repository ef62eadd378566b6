"""Bottom-k sketches of word shingles, used to compare documents within a bounded batch (tile)."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, count
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from starforge.llm.grams import hash_ngrams, concat_ranges

# Upper bound on the estimate's false negative rate at the threshold. It is far lower for more similar pairs.
ESTIMATE_MISS_RATE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer words is a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.sketch_size) < 1
            or self.percent > 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")

    @property
    def run_length(self) -> int:
        """The number of consecutive sketch values, with wraparound, that two matching texts share.

        Matching texts have at least this many common shingles per differing one, so such a run is guaranteed if
        their union fits in a sketch. With 64 values, about one in a million larger pairs at exactly 80% has none.
        """
        return min(max(self.percent // max(100 - self.percent, 1), 1), 4)

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        k = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            comb(k, hits) * threshold**hits * (1 - threshold) ** (k - hits)
            for hits in range(k)
        )
        return sum(cdf < ESTIMATE_MISS_RATE for cdf in accumulate(binomial_pmf)) / k

    def sketch(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the distinct shingle count and the bottom-k hashes in ascending order."""
        hashes = self.shingle_hashes(text)
        return len(hashes), hashes[: self.sketch_size].copy()

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, len(words))).view(np.int64)
        )
        return np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )


class Tile:
    """A batch of a few hundred texts with an inverted index over their sketch values."""

    def __init__(
        self, texts: list[bytes], similarity: Similarity, min_estimate: float
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._min_estimate = min_estimate
        sizes, self._sketches = zip(*map(similarity.sketch, texts))
        self._sizes = np.array(sizes)
        self._lengths = np.minimum(self._sizes, similarity.sketch_size)
        values = np.concatenate(self._sketches)
        order = values.argsort()
        self._values = values[order]
        self._owners = np.arange(len(texts)).repeat(self._lengths)[order]
        self._ranks = concat_ranges(np.zeros_like(self._lengths), self._lengths)[order]
        self._numbering: dict[bytes, int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def linked(self, text_idx: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the texts in `candidate_mask` that match the text at `text_idx`."""
        percent = self._similarity.percent
        size = self._sizes[text_idx]
        candidate_mask = candidate_mask & (
            100 * np.minimum(self._sizes, size)
            >= percent * np.maximum(self._sizes, size)
        )
        if candidate_mask.any():
            candidate_mask &= self._estimates(text_idx) >= self._min_estimate
        candidates = candidate_mask.nonzero()[0]
        if not len(candidates):
            return candidates
        query_set = self._full_set(text_idx)
        candidate_sets = [self._full_set(idx) for idx in candidates.tolist()]
        in_query = np.zeros(len(self._numbering), np.int32)
        in_query[query_set] = 1
        sizes = np.array([len(shingles) for shingles in candidate_sets])
        n_shared = np.add.reduceat(
            in_query.take(np.concatenate(candidate_sets)), sizes.cumsum() - sizes
        )
        return candidates[
            100 * n_shared >= percent * (len(query_set) + sizes - n_shared)
        ]

    def _estimates(self, text_idx: int) -> np.ndarray:
        """Estimate each text's Jaccard similarity to the text at `text_idx` from the bottom k values of their union."""
        query_sketch = self._sketches[text_idx]
        k = self._similarity.sketch_size
        starts = self._values.searchsorted(query_sketch)
        lengths = self._values.searchsorted(query_sketch, "right") - starts
        postings = concat_ranges(starts, lengths)
        candidate_ranks = np.full((len(self._texts), len(query_sketch)), -1, np.int32)
        candidate_ranks[
            self._owners[postings], np.arange(len(query_sketch)).repeat(lengths)
        ] = self._ranks[postings]
        is_shared = candidate_ranks >= 0
        overlaps = is_shared.cumsum(axis=1, dtype=np.int32)
        union_ranks = (
            np.arange(len(query_sketch), dtype=np.int32)
            + candidate_ranks
            - (overlaps - 1)
        )
        union_lengths = np.minimum(
            len(query_sketch) + self._lengths - overlaps[:, -1], k
        )
        return (is_shared & (union_ranks < k)).sum(axis=1) / union_lengths

    def _full_set(self, text_idx: int) -> np.ndarray:
        """Return all of a text's shingles as tile-local IDs, so hash collisions cannot cause a false match."""
        if text_idx not in self._sets:
            shingles = self._similarity.shingles(self._texts[text_idx])
            self._sets[text_idx] = np.fromiter(
                map(self._numbering.__getitem__, shingles), np.intp, len(shingles)
            )
        return self._sets[text_idx]
