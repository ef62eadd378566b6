"""Detect benchmark contamination in documents, tolerating case and punctuation changes, truncation and small edits.

A document leaks an item if some window of the item matches a substring within a maximum edit distance. By the q-gram
lemma, such a match shares at least `window + 1 - q * (edits + 1)` q-grams, all within `edits + 1` adjacent diagonals.
Shared q-grams are therefore counted in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only windows
that reach the threshold in a band are verified by banded alignment. The filter has no false negatives.

Null or empty text never matches. Rows are processed independently, so null ids, duplicates and empty tables pass
through. Benchmark rows are deduplicated, those without text are ignored, and a null `item_id` is reported as null.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, length, md5, size

from starforge.llm.corpus import unique_column_name, valid_utf8_text
from starforge.llm.grams import TextNormalizer, hash_ngrams, concat_ranges
from starforge.llm.tasks import batched_udf, share
from starforge.operators.numbering import add_running_totals
from starforge.session import materialize_as_parquet

LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: int, coverage: double, start: int, stop: int>>"
)

# Number of diagonals between band starts. Each band overlaps the next by `edits` diagonals.
_BAND_STEP = 8
# A band and a benchmark position are packed into one sortable integer, with the position in this many low bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
# Text is recursively halved until each part has at most this many characters and q-gram hits.
_PART_SIZE = 2**17
_ALIGNMENT_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for detecting a leak, in characters after normalizing case and punctuation.

    Items shorter than `window` are matched whole, with fewer edits allowed. Items shorter than `min_chars` are
    ignored because they would match unrelated text by chance.
    """

    window: int = 50
    edits: int = 4
    q: int = 8
    min_chars: int = 25

    def __post_init__(self) -> None:
        if self.q * (self.edits + 1) > self.window or self.q > self.min_chars:
            raise ValueError(
                "q is too large: a match within the budget could share no q-gram"
            )


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    column: str = "leaks",
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add or replace `column` with an array that has one entry per benchmark item found in the row's text.

    Each entry has the minimum `edits` of any matching window, the fraction of the item that matching windows cover,
    and their `start` and `stop` code point offsets in the text. The benchmark is broadcast in blocks of `block_chars`
    plus at most one item, with one pass over the documents per block. Documents are never shuffled.
    """
    marked_df = docs.withColumn(column, array().cast(LEAKS_SCHEMA))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        if block_idx:
            marked_df = materialize_as_parquet(marked_df)
        block_leaks = _search_column(docs.sparkSession, BenchmarkIndex(items, rule))
        marked_df = marked_df.withColumn(column, concat(column, block_leaks))
    return marked_df


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that match any benchmark item, leaving all columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        mark_leaks(docs, benchmark, rule, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _iter_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list]:
    items_df = (
        benchmark.select(col("item_id").cast("long"), valid_utf8_text().alias("text"))
        .filter("text != ''")
        .distinct()
    )
    cumulative_df = add_running_totals(
        items_df, {"reached": length("text")}, ["item_id", md5("text")]
    )
    blocks_df = cumulative_df.withColumn(
        "block", expr(f"(reached - length(text)) DIV {block_chars}")
    )
    for (block,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(col("block") == block).select(
            "item_id", "text"
        ).collect()


def _search_column(spark: SparkSession, index: "BenchmarkIndex") -> Column:
    broadcast_index = share(spark, index)
    return batched_udf(
        spark, lambda text: broadcast_index.value.search(text), LEAKS_SCHEMA
    )(valid_utf8_text())


class BenchmarkIndex:
    """An inverted index from q-gram hashes to positions in the concatenated, normalized benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], rule: MatchRule
    ) -> None:
        self._rule, self._fold = rule, TextNormalizer()
        normalized = [(item_id, self._fold(text)[0]) for item_id, text in items]
        normalized = [
            (item_id, points)
            for item_id, points in normalized
            if len(points) >= rule.min_chars
        ]
        self._ids = [item_id for item_id, _ in normalized]
        if not normalized:
            return
        self._points = np.concatenate([points for _, points in normalized])
        self._lengths = np.array([len(points) for _, points in normalized])
        self._starts = self._lengths.cumsum() - self._lengths
        self._item_at = np.arange(len(normalized), dtype=np.int32).repeat(self._lengths)
        self._widths = np.minimum(self._lengths, rule.window)
        self._budgets = np.minimum(
            self._widths * rule.edits // rule.window, self._widths // rule.q - 1
        )
        self._needed = self._widths + 1 - rule.q * (self._budgets + 1)

        positions = np.concatenate(
            [
                start + self._gram_places(item)
                for start, (_, item) in zip(self._starts, normalized)
            ]
        )
        self._slot_bits = min(len(positions).bit_length() + 5, 22)
        slots = self._slots(self._points)[positions]
        self._places = positions[slots.argsort()]
        self._sizes = np.bincount(slots, minlength=2**self._slot_bits).astype(np.int32)
        self._firsts = self._sizes.cumsum(dtype=np.int32) - self._sizes
        self._occupied = self._sizes > 0

    def search(self, text: str) -> list[tuple]:
        """Return the leaks found in `text`, in benchmark item order."""
        if not self._ids:
            return []
        points, offsets = self._fold(text)
        matches_by_item: dict[int, tuple[int, int, int, set[int]]] = {}
        for windows, edits, stops in self._matches(points, 0):
            items = self._item_at[windows]
            for item in np.unique(items).tolist():
                item_mask = items == item
                min_edits, min_end, max_end, starts = matches_by_item.get(
                    item, (self._rule.edits, len(points), 0, set())
                )
                starts.update(windows[item_mask].tolist())
                ends = stops[item_mask]
                matches_by_item[item] = (
                    min(min_edits, edits[item_mask].min()),
                    min(min_end, ends.min()),
                    max(max_end, ends.max()),
                    starts,
                )

        leaks = []
        for item, (min_edits, min_end, max_end, starts) in sorted(
            matches_by_item.items()
        ):
            width = self._widths[item]
            covered_chars = width + np.minimum(np.diff(sorted(starts)), width).sum()
            start = offsets[max(min_end - width, 0)]
            stop = offsets[min(max_end, len(points)) - 1] + 1
            leaks.append(
                (
                    self._ids[item],
                    int(min_edits),
                    float(covered_chars / self._lengths[item]),
                    int(start),
                    int(stop),
                )
            )
        return leaks

    def _gram_places(self, item: np.ndarray) -> np.ndarray:
        """Return q-gram positions for an item's distinct windows only, so repetition does not cause excessive hits."""
        width = min(len(item), self._rule.window)
        is_first_occurrence = np.zeros(len(item) - width + 1)
        is_first_occurrence[
            np.unique(hash_ngrams(item, width), return_index=True)[1]
        ] = 1
        return np.convolve(
            is_first_occurrence, np.ones(width - self._rule.q + 1)
        ).nonzero()[0]

    def _slots(self, points: np.ndarray) -> np.ndarray:
        return (hash_ngrams(points, self._rule.q) >> 64 - self._slot_bits).view(
            np.int64
        )

    def _matches(
        self, points: np.ndarray, offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matching windows as (benchmark start positions, edit distances, text end positions)."""
        if len(points) <= _PART_SIZE:
            slots = self._slots(points)
            text_positions = self._occupied.take(slots).nonzero()[0]
            slots = slots.take(text_positions)
            hit_counts = self._sizes.take(slots)
        max_match_length = self._rule.window + self._rule.edits
        if len(points) > _PART_SIZE or (
            hit_counts.sum() > _PART_SIZE and len(points) > 4 * max_match_length
        ):
            middle = len(points) // 2
            yield from self._matches(points[: middle + max_match_length], offset)
            yield from self._matches(points[middle:], offset + middle)
            return
        benchmark_positions = self._places.take(
            concat_ranges(self._firsts.take(slots), hit_counts)
        )
        candidates = self._filter(
            text_positions.repeat(hit_counts), benchmark_positions
        )
        for start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
            windows, edits, stops = self._align(
                points, candidates[start : start + _ALIGNMENT_BATCH_SIZE]
            )
            is_match = edits <= self._budgets[self._item_at[windows]]
            yield windows[is_match], edits[is_match], stops[is_match] + offset

    def _filter(self, text_positions: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the packed (band, window) candidates whose hit count meets the q-gram lemma threshold."""
        bands, band_offsets = np.divmod(text_positions - places, _BAND_STEP)
        hits = (bands << _POSITION_BITS) + places
        hits = np.concatenate(
            (hits, hits[band_offsets < self._rule.edits] - (1 << _POSITION_BITS))
        )
        hits.sort()

        # Starting from each hit, check whether the required number of consecutive hits fits in one window.
        items = self._item_at.take(hits & _POSITION_MASK)
        last_indices = np.arange(len(hits)) + self._needed.take(items) - 1
        slack = (
            self._widths.take(items)
            - self._rule.q
            - (hits.take(last_indices, mode="clip") - hits)
        )
        candidate_indices = ((last_indices < len(hits)) & (slack >= 0)).nonzero()[0]
        if not len(candidate_indices):
            return candidate_indices
        hits = hits[candidate_indices]
        items = items[candidate_indices]
        item_starts = (hits & ~_POSITION_MASK) + self._starts[items]
        min_starts = np.maximum(hits - slack[candidate_indices], item_starts)
        max_starts = np.minimum(
            hits, item_starts + self._lengths[items] - self._widths[items]
        )
        return np.unique(
            concat_ranges(min_starts, (max_starts - min_starts + 1).clip(0))
        )

    def _align(
        self, points: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each window's banded edit distance to its best-matching substring, vectorized across windows."""
        windows = candidates & _POSITION_MASK
        widths = self._widths[self._item_at[windows]]
        text_starts = (candidates >> _POSITION_BITS) * _BAND_STEP + windows
        band_width = _BAND_STEP + self._rule.edits
        offsets = np.arange(widths.max() + band_width)[:, None]
        pattern = self._points.take(windows + offsets, mode="clip")
        text = np.pad(points, 1).take(text_starts + offsets + 1, mode="clip")

        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.zeros((band_width, len(windows)), np.int32)
        for row in range(widths.max()):
            next_costs = costs + (text[row : row + band_width] != pattern[row])
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            next_costs = np.minimum.accumulate(next_costs - diagonals) + diagonals
            costs = np.where(row < widths, next_costs, costs)
        return windows, costs.min(axis=0), text_starts + costs.argmin(axis=0) + widths
