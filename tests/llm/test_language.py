from collections import Counter

import numpy as np
import pytest

from starforge.llm.grams import TextNormalizer
from starforge.llm.language import (
    CELL_BITS,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from starforge.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    numbered,
    generate_text,
    table,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "lang string, text string"
# Synthetic languages, each defined by a set of syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("zu", "gré", "wi", "of", "ha", "by"),
    "cc": ("ми", "ло", "да", "жу", "語"),
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 400, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    edge_case_rows = [
        (None, generate_text(9)),
        ("aa", None),
        ("bb", ""),
        ("dd", "123"),
        ("bb", generate_text(10, 20)),
    ]
    return train_language_filters(table(spark, rows + edge_case_rows, EXAMPLES_SCHEMA))


def test_held_out_accuracy(spark, realistic):
    docs = spark.read.parquet(f"{realistic}/documents.parquet")
    held_out = (
        document_languages(spark, realistic)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert 200 < len(held_out) < 300
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_classifies_short_and_very_long_texts_without_truncation(spark, filters):
    texts = [
        generate_text(99, 3, syllables).upper() for syllables in LANGUAGES.values()
    ]
    texts.append(
        generate_text(1, 40_000) + " " + generate_text(2, 120_000, LANGUAGES["bb"])
    )
    assert collect_by_doc_id(
        identify_languages(numbered(spark, texts), filters), "lang_pred"
    ) == ["aa", "bb", "cc", "bb"]


def test_handles_edge_case_rows(spark, filters):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, generate_text(5)),
        (None, generate_text(5)),
        (4, "ξψ"),
    ]
    actual = identify_languages(
        with_conflicting_columns(table(spark, rows), "lang lang_pred score"), filters
    ).collect()
    assert Counter((row.doc_id, row.lang_pred, row.score > 0) for row in actual) == {
        **{(doc_id, "und", False): 1 for doc_id in (1, 2, 3)},
        (None, "aa", True): 2,
        (4, "aa", False): 1,
    }
    assert sorted(filters.languages) == ["aa", "bb", "cc"] and {
        row.lang for row in actual
    } == {"lang"}


def test_handles_empty_inputs(spark, filters):
    assert identify_languages(table(spark, []), filters).isEmpty()
    assert train_language_filters(table(spark, [], EXAMPLES_SCHEMA)).classify(
        "words"
    ) == ("und", 0.0)


def test_supports_more_than_64_languages(spark):
    alphabets = {
        f"l{i}": tuple(chr(0x4E00 + 4 * i + offset) for offset in range(4))
        for i in range(70)
    }
    examples = table(
        spark,
        [(lang, generate_text(1, 50, chars)) for lang, chars in alphabets.items()],
        EXAMPLES_SCHEMA,
    )
    model = train_language_filters(examples)
    assert [
        model.classify(generate_text(2, 9, chars))[0] for chars in alphabets.values()
    ] == list(alphabets)


def test_saturated_bloom_filter_does_not_cause_misclassification(filters):
    saturated_bits = (np.random.default_rng(0).random(2**CELL_BITS) < 0.9).astype(
        np.uint8
    ) << 3
    model = LanguageFilters(
        [*filters.languages, "noise"],
        filters._planes | saturated_bits,
        TextNormalizer(),
    )
    assert model.false_positive_rates[-1] == pytest.approx(0.81, abs=0.01)
    assert (
        model.classify(
            generate_text(7, 900) + " " + generate_text(8, 1500, tuple("αβγδεζηθικλμ"))
        )[0]
        == "aa"
    )
