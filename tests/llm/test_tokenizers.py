"""Check token counts and IDs against the Hugging Face Tokenizers and SentencePiece reference implementations."""

import random
from collections import Counter
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_ids,
    encode_texts,
    load_model,
)
from starforge.llm.queries import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    document_token_counts,
    piece_round_trip,
    resolve_tokenizer_path,
)
from starforge.llm.tasks import MemoCache
from starforge.llm.token_counts import (
    StateMap,
    compose,
    count_tokens,
    prefix_scan,
    read_chunk,
)
from starforge.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

WORDS = resolve_tokenizer_path(WORD_TOKENIZER)
PIECES = resolve_tokenizer_path(PIECE_MODEL)
FRAGMENTS = [
    *"' 's 'r 're 'l 'll 'v e S a aa the ing tion 7 ² . ! ... < | > İ ΟΔΟΣ ß é 語 😀 \u0301 ▁ \ufeff \0".split(
        " "
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ),
    *(
        " ",
        " " * 7,
        " " * 19,
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u200b",
        "\u3000",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "It's twice"),
    (None, "It's twice"),
    (3, generate_text(1, 60_000)),
    (3, "a" * 70_001),
    (4, "".join(random.Random(0).choices(FRAGMENTS, k=9000))),
]


@pytest.fixture(scope="module")
def library_count():
    reference_tokenizer = Tokenizer.from_file(WORDS)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def machine():
    return CountingTransducer(WORDS)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(load_model(PIECES), [], [])


@pytest.fixture(scope="module")
def decoder():
    return PieceDecoder(load_model(PIECES))


def texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@settings(max_examples=1500, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_token_count_matches_reference_for_any_chunk_size(
    machine, library_count, text, chunk_size
):
    padded = f" {machine.normalize(text)} "
    state_maps = [
        read_chunk(machine, StateMap(padded[start : start + chunk_size]))
        for start in range(0, len(padded), chunk_size)
    ]
    assert prefix_scan(state_maps, partial(compose, machine))[
        -1
    ].emitted == library_count(text)


def test_prefix_scan_returns_all_prefixes():
    for length in range(12):
        letters = "abcdefghijkl"[:length]
        assert prefix_scan(letters, str.__add__) == [
            letters[: stop + 1] for stop in range(length)
        ]


def test_token_count_query_matches_reference(spark, realistic, library_count):
    counts = {
        doc_id: (len(text.encode()), library_count(text))
        for doc_id, text in texts_by_id(realistic).items()
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    ]
    assert sorted(
        map(tuple, document_token_counts(spark, realistic).collect())
    ) == sorted(expected)


def test_count_tokens_handles_edge_case_rows(spark, library_count, distributed):
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS), "n_tokens chunk map partition"
    )
    actual = count_tokens(docs, WORDS, chunk_chars=997).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(row.chunk_ends == sorted(row.chunk_ends) for row in actual)
    assert count_tokens(table(spark, []), WORDS).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(resolve_tokenizer_path("byte_bpe_50k.json"))


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode(text)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.just(28_705),
        max_size=12,
    )
)
def test_decode_matches_sentencepiece(decoder, library, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_round_trip_query_encodes_once_without_shuffle(spark, realistic, library):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text, add_eos=True)
        for doc_id, text in texts_by_id(realistic).items()
    }
    result = piece_round_trip(spark, realistic)
    assert executed_plan(result).count(
        "ArrowEvalPython"
    ) == 2 and "Exchange" not in executed_plan(result)
    assert sorted(map(tuple, result.collect())) == sorted(
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )


def test_encode_and_decode_handle_edge_case_rows(spark, library):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS), "ids decoded other")
    rows = decode_ids(
        encode_texts(docs, PIECES, add_begin=True, add_end=True), PIECES
    ).collect()
    assert [(row.doc_id, row.text, row.other) for row in rows] == [
        (*row, "other") for row in EDGE_CASE_ROWS
    ]
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert decode_ids(encode_texts(table(spark, []), PIECES), PIECES).isEmpty()


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = table(spark, [(None,), ([],), ([None, 99_999],)], "ids array<int>")
    assert [row.decoded for row in decode_ids(df, PIECES).collect()] == [
        "",
        "",
        " ⁇  ⁇ ",
    ]


def test_full_cache_stays_bounded_and_retains_oldest_keys():
    cache = MemoCache(lambda key: 2 * key, limit=10)
    keys = [*map(str, range(100)), "long" * 100]
    assert [cache[key] for key in keys] == [2 * key for key in keys]
    assert len(cache) <= 10 and keys[0] in cache and keys[-1] not in cache
