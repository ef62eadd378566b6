"""Linear-time SentencePiece BPE encoder and the corresponding decoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding their concatenation yields the same two pieces. Each prefix of a text therefore has exactly one final piece
that is compatible with the final piece of the preceding prefix. An Aho-Corasick automaton finds the candidate pieces
ending at each character, the compatible one is stored in a table, and the ids are recovered by backtracking.
"""

import re
from array import array
from collections.abc import Iterator
from functools import partial
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starforge.llm.corpus import valid_utf8_text
from starforge.llm.grams import concat_ranges
from starforge.llm.merges import merge
from starforge.llm.tasks import MemoCache, batched_udf, limit_arrow_batch_size, share

SPACE_MARK = "\u2581"

_Kind = ModelProto.SentencePiece
# No piece has a space after a non-space character, so each word and its leading spaces can be encoded independently.
_WORD = re.compile(" *[^ ]+| +")
_WORD_END = re.compile("[^ ] ")
_BLOCK_SIZE = 2**16
# Python's surrogateescape decodes each invalid UTF-8 byte to one of these surrogates; SentencePiece uses U+FFFD.
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model_path: str, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Add or replace the `ids` column with the token ids of each full text, matching the SentencePiece library.

    Null text is encoded as an empty string. Rows are processed independently, so null document ids, duplicate rows
    and empty DataFrames pass through.
    """
    model = load_model(model_path)
    bos_ids = [model.trainer_spec.bos_id] * add_begin
    eos_ids = [model.trainer_spec.eos_id] * add_end
    encoder = share(docs.sparkSession, PieceEncoder(model, bos_ids, eos_ids))
    encode = batched_udf(
        docs.sparkSession, lambda text: encoder.value.encode(text), "array<int>"
    )
    return docs.withColumn("ids", encode(valid_utf8_text()))


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    limit_arrow_batch_size(df.sparkSession)
    decoder = share(df.sparkSession, PieceDecoder(load_model(model_path)))

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        end_offsets = batch.value_lengths().fill_null(0).to_numpy().cumsum()
        ids_per_row = np.split(batch.flatten().fill_null(-1).to_numpy(), end_offsets)[
            :-1
        ]
        return pa.array([decoder.value.decode(ids) for ids in ids_per_row], pa.string())

    return df.withColumn("decoded", decode("ids"))


def load_model(path: str) -> ModelProto:
    """Load a SentencePiece model, raising `ValueError` if it uses features the encoder does not support."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type != TrainerSpec.BPE or not trainer.byte_fallback:
        raise ValueError(f"{path} is no BPE model with byte fallback")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
    ):
        raise ValueError(f"{path} normalises its input")
    for piece in model.pieces:
        if piece.type in (
            _Kind.USER_DEFINED,
            _Kind.UNUSED,
        ) or SPACE_MARK in piece.piece.lstrip(SPACE_MARK):
            raise ValueError(
                f"{path} has user-defined or unused pieces, or pieces that span words"
            )
    return model


class PieceEncoder:
    """Encodes text word by word, caching the token ids of frequent words.

    The caches hold no references to their owners, so a worker frees them as soon as it switches to another model.
    """

    def __init__(
        self, model: "ModelProto", bos_ids: list[int], eos_ids: list[int]
    ) -> None:
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        self._begin = array("i", bos_ids).tobytes()
        self._end = array("i", eos_ids).tobytes()
        self._words = MemoCache(WordEncoder(model).encode, limit=680_000)

    def encode(self, text: str) -> np.ndarray:
        normalized = self._prefix + text.replace(SPACE_MARK, " ") if text else ""
        blocks = (
            b"".join(map(self._words.__getitem__, words))
            for words in _iter_word_blocks(normalized)
        )
        return np.frombuffer(b"".join((self._begin, *blocks, self._end)), np.intc)


class WordEncoder:
    """Encodes single words using a model's automaton and merge ranks. Pieces use spaces instead of `SPACE_MARK`."""

    def __init__(self, model: "ModelProto") -> None:
        self._ids, ranks, self._byte_ids = {}, {}, {}
        self._automaton = ahocorasick.Automaton()
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == entry.BYTE:
                self._byte_ids[_parse_byte_piece(entry.piece)] = piece_id
            elif entry.type == entry.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                self._ids[piece], ranks[piece] = piece_id, -entry.score
                if len(piece) > 1:
                    self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = MemoCache(partial(_are_compatible, ranks))

    def encode(self, word: str) -> bytes:
        # last_piece[n] is the final piece of word[:n]: a single character unless a longer match is compatible.
        last_piece = ["", *word]
        resolved_length = 0
        compatible = self._compatible
        for end_index, piece in self._automaton.iter(word):
            if (
                end_index >= resolved_length
                and compatible[last_piece[end_index + 1 - len(piece)], piece]
            ):
                resolved_length = end_index + 1
                last_piece[resolved_length] = piece

        ids, length = array("i"), len(word)
        while length:
            piece = last_piece[length]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            length -= len(piece)
        ids.reverse()
        return ids.tobytes()


def _are_compatible(ranks: dict[str, float], pair: tuple[str, str]) -> bool:
    merged = merge("".join(pair), lambda left, right: ranks.get(left + right, inf))
    return merged == [piece for piece in pair if piece]


class PieceDecoder:
    """Decodes token ids to text using a lookup table of each piece's bytes."""

    def __init__(self, model: "ModelProto") -> None:
        surfaces = []
        for entry in model.pieces:
            if entry.type == entry.BYTE:
                surfaces.append(bytes([_parse_byte_piece(entry.piece)]))
            elif entry.type == entry.UNKNOWN:
                surfaces.append(model.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(
                    b""
                    if entry.type == entry.CONTROL
                    else entry.piece.replace(SPACE_MARK, " ").encode()
                )
        self._bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._starts = self._lengths.cumsum() - self._lengths
        self._unknown = model.trainer_spec.unk_id
        add_dummy_prefix = model.normalizer_spec.add_dummy_prefix
        self._has_prefix = [
            add_dummy_prefix and entry.piece.startswith(SPACE_MARK)
            for entry in model.pieces
        ]

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where((ids < 0) | (ids >= len(self._lengths)), self._unknown, ids)
        is_control = self._lengths.take(ids) == 0
        if is_control.all():
            return ""
        # Control tokens produce no text, but the bytes on either side must not combine into one character.
        text = "".join(map(self._spell, np.split(ids, is_control.nonzero()[0])))
        return text[1:] if self._has_prefix[ids[is_control.argmin()]] else text

    def _spell(self, ids: np.ndarray) -> str:
        blocks = (
            ids[start : start + _BLOCK_SIZE]
            for start in range(0, len(ids), _BLOCK_SIZE)
        )
        raw = b"".join(
            self._bytes.take(
                concat_ranges(self._starts.take(ids), self._lengths.take(ids))
            )
            for ids in blocks
        )
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _iter_word_blocks(text: str) -> Iterator[list[str]]:
    """Yield the words of a text in blocks of roughly `_BLOCK_SIZE` characters."""
    start = 0
    while start < len(text):
        boundary = _WORD_END.search(text, start + _BLOCK_SIZE)
        stop = boundary.start() + 1 if boundary else len(text)
        yield _WORD.findall(text, start, stop)
        start = stop
