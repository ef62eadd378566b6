"""A word-level BPE tokenizer compiled into a deterministic token-counting transducer.

A state is the current word type followed by the pending bytes that have not been tokenized yet. Each transition
consumes one character and emits the number of tokens it finalizes. The full automaton is far too large to build,
so transitions are compiled lazily on first use.
"""

import json
import re
from math import inf
from os.path import commonprefix
from pathlib import Path

from tokenizers import Regex, normalizers

from starforge.llm.merges import merge
from starforge.llm.tasks import MemoCache

# The supported normalization and pre-tokenization steps, as declared in a tokenizer file.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Character and word types. HELD buffers a leading apostrophe until it is known whether it starts a contraction.
BLANK = "_"
LETTER = "L"
DIGIT = "N"
OTHER = "O"
HELD = "H"
IDLE = BLANK
# Normalized text is lowercase, so an uppercase letter is a safe placeholder for special tokens.
SPECIAL = "S"

# Text within U+0000-U+024F is already in NFC, and Python lowercases it the same way as the tokenizer.
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")


class CountingTransducer:
    """Counts tokens to match the `tokenizers` library. Special tokens in the text count as one, and none are added."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_supported(spec):
            raise ValueError(f"{path} is no lower-casing BPE tokenizer with word ends")
        model = spec["model"]
        self._word_end = model["end_of_word_suffix"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merge_pairs)}
        tokens = (token.removesuffix(self._word_end) for token in model["vocab"])
        self._token_starts = {
            token[:length] for token in tokens for length in range(1, len(token) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._byte_symbols = _byte_symbols()

        self._characters = MemoCache(self._describe)
        self._merged = MemoCache(
            lambda symbols: merge(symbols, self._rank), limit=80_000
        )
        self._transitions = MemoCache(
            lambda key: self._compile(key[:-1], key[-1]), limit=680_000
        )
        self._loops = MemoCache(lambda run: self.walk(IDLE, run + " ")[1])

    def normalize(self, text: str) -> str:
        """Normalize text for the transducer, replacing special tokens with a placeholder."""
        return SPECIAL.join(
            map(_lower_case, self._specials.split(text.replace("\n", " ")))
        )

    def walk(self, state: str, characters: str) -> tuple[str, int]:
        """Consume `characters` from `state` and return the final state and the number of tokens emitted."""
        transitions, total = self._transitions, 0
        for character in characters:
            state, emitted = transitions[state + character]
            total += emitted
        return state, total

    def count_runs(self, runs: list[str]) -> int:
        """Count the tokens in space-delimited runs. Each starts and ends in the idle state, so its count is cached."""
        return sum(map(self._loops.__getitem__, runs))

    def _compile(self, state: str, character: str) -> tuple[str, int]:
        word_type, pending = state[0], state[1:]
        if word_type == HELD:
            buffered = pending + character
            if buffered in CONTRACTIONS:
                return IDLE, self._finish(buffered)
            if any(contraction.startswith(buffered) for contraction in CONTRACTIONS):
                return HELD + buffered, 0
            return self.walk(OTHER + "'", buffered[1:])
        if character == SPECIAL:
            return IDLE, self._finish(pending) + 1
        char_type, symbols = self._characters[character]
        if char_type == BLANK:
            return IDLE, self._finish(pending)
        if char_type == DIGIT:
            return IDLE, self._finish(pending) + self._finish(symbols)
        if char_type != word_type:
            return (HELD if character == "'" else char_type) + symbols, self._finish(
                pending
            )
        pending += symbols
        final_tokens = self._settled(pending)
        return word_type + pending[sum(map(len, final_tokens)) :], len(final_tokens)

    def _settled(self, pending: str) -> list[str]:
        """Return the leading tokens that no continuation of the word can change.

        Some token must cover the last byte, and the bytes before a token are merged independently of it. The
        common prefix of the tokenizations for every possible start of that token is therefore final.
        """
        starts = (
            start
            for start in range(len(pending))
            if pending[start:] in self._token_starts
        )
        return commonprefix([self._merged[pending[:start]] for start in starts])

    def _finish(self, pending: str) -> int:
        return (
            len(merge([*pending[:-1], pending[-1] + self._word_end], self._rank))
            if pending
            else 0
        )

    def _rank(self, left: str, right: str) -> float:
        return self._ranks.get((left, right), inf)

    def _describe(self, character: str) -> tuple[str, str]:
        return _classify_character(character), "".join(
            self._byte_symbols[byte] for byte in character.encode()
        )


def _lower_case(text: str) -> str:
    if _BEYOND_LATIN.search(text):
        return normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str(text)
    return text.lower()


def _classify_character(character: str) -> str:
    """Classify a character with the tokenizer's own regex engine, since Unicode versions differ between libraries."""
    for char_type, pattern in ((BLANK, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}")):
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character):
            return char_type
    return OTHER


def _is_supported(spec: dict) -> bool:
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        spec["model"]["type"] == "BPE"
        and bool(spec["model"]["end_of_word_suffix"])
        and (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not any(token["normalized"] for token in spec["added_tokens"])
    )


def _byte_symbols() -> list[str]:
    """Build the byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest in order from U+0100."""
    fallback_symbols = map(chr, range(256, 512))
    return [
        symbol if symbol.isprintable() and symbol != " " else next(fallback_symbols)
        for symbol in map(chr, range(256))
    ]
