"""Reference implementation of byte-pair encoding (BPE) merges, used to build the tokenizers' lookup tables."""

from collections.abc import Callable, Iterable
from math import inf


def merge(symbols: Iterable[str], rank_fn: Callable[[str, str], float]) -> list[str]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair has a finite rank.

    Runs in quadratic time, so it is intended for strings only a few tokens long.
    """
    tokens = list(symbols)
    ranks = list(map(rank_fn, tokens, tokens[1:]))
    while ranks and (min_rank := min(ranks)) < inf:
        pos = ranks.index(min_rank)
        tokens[pos] += tokens.pop(pos + 1)
        del ranks[pos]
        if pos:
            ranks[pos - 1] = rank_fn(tokens[pos - 1], tokens[pos])
        if pos < len(ranks):
            ranks[pos] = rank_fn(tokens[pos], tokens[pos + 1])
    return tokens
