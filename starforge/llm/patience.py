"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Match = tuple[int, int]


def patience_diff(left_lines: Sequence[int], right_lines: Sequence[int]) -> list[Match]:
    """Return the index pairs of matching lines, in ascending order on both sides.

    Lines that occur exactly once on each side anchor the alignment, which is then extended into the gaps between them.
    """
    matches = []
    gaps = [(range(len(left_lines)), range(len(right_lines)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and left_lines[left[end]] == right_lines[right[end]]:
                matches.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        anchors = _longest_increasing_subsequence(
            _find_anchors(left_lines, left, right_lines, right)
        )
        if anchors:
            matches += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def _find_anchors(
    left_lines: Sequence[int], left: range, right_lines: Sequence[int], right: range
) -> list[Match]:
    """Match lines that are unique on both sides, falling back to the first occurrence of each common line."""
    if not left or not right:
        return []
    left_first_index = {left_lines[index]: index for index in reversed(left)}
    right_first_index = {right_lines[index]: index for index in reversed(right)}
    common = left_first_index.keys() & right_first_index.keys()
    counts = Counter(
        [*left_lines[left.start : left.stop], *right_lines[right.start : right.stop]]
    )
    unique = [line for line in common if counts[line] == 2]
    return sorted(
        (left_first_index[line], right_first_index[line]) for line in unique or common
    )


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence of pairs whose second index also increases, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
