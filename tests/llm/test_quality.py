import random
from collections import Counter

import pytest
from pyspark.sql.functions import array

from starforge.llm import quality
from starforge.llm.queries import document_quality
from tests.compare import assert_same_table
from tests.llm.corpora import (
    collect_by_doc_id,
    executed_plan,
    generate_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def test_query_matches_reference_sql(spark, realistic):
    assert_same_table(
        document_quality(spark, realistic),
        run_reference_sql("document_quality", realistic),
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "é😀 <b>\n\n \né😀 <b>\né😀 <b>\r\n",
        "a\u00a0b\vc",
        "",
        None,
    ]
    metrics = quality.compute_document_metrics(
        table(spark, [(*row, "h") for row in enumerate(texts)], SCHEMA), "source"
    )
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert collect_by_doc_id(metrics.withColumn("all", array(columns)), "all") == [
        [7, 7, 0, 0, 6],
        [4, 4, 0, 0, 4],
        [6, 15, 6, 1, 6],
        [2, 4, 0, 0, 0],
        [0, 0, 0, 0, 0],
        [0, 0, 0, 0, 0],
    ]
    assert "Exchange" not in executed_plan(
        metrics
    ) and "EvalPython" not in executed_plan(metrics)


@pytest.mark.parametrize("hash_bits", [33, 2])
def test_repeated_word_counts_match_brute_force_with_long_text_and_hash_collisions(
    spark, monkeypatch, hash_bits
):
    monkeypatch.setattr(quality, "_START_BITS", 64 - hash_bits)
    rng = random.Random(1)
    word_lists = [rng.choices("abcd", k=length) for length in range(40)] + [
        generate_text(1, 100_000).split() * 2
    ]

    def count_repeated_words(words):
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )

    docs = table(
        spark,
        [(doc_id, " ".join(words), "h") for doc_id, words in enumerate(word_lists)],
        SCHEMA,
    )
    assert collect_by_doc_id(quality.evaluate_documents(docs), "n_repeat_words") == [
        count_repeated_words(words) for words in word_lists
    ]


def test_drops_low_quality_host_unless_sample_is_small(spark):
    host_stats = {
        "spam.example": (90, 100),
        "tiny.example": (2, 3),
        **{f"fine{n}.example": (n, 40) for n in range(12)},
    }
    rows = [
        (
            None,
            "too short" if page < n_failures else generate_text(f"{host}{page}"),
            f"https://WWW.{host}/{page}",
        )
        for host, (n_failures, n_pages) in host_stats.items()
        for page in range(n_pages)
    ]
    evaluated = quality.evaluate_documents(table(spark, rows, SCHEMA)).collect()
    retained_counts = Counter(row.host for row in evaluated if row.kept)
    assert (
        retained_counts["spam.example"],
        retained_counts["tiny.example"],
        retained_counts["fine5.example"],
    ) == (0, 1, 35)
    failure_rates = {row.host: row.host_failure_rate for row in evaluated}
    assert (
        158 / 583 < failure_rates["tiny.example"] < 0.55
        and 0.85 < failure_rates["spam.example"] < 0.9
    )


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    failure_rates = [rng.betavariate(4, 16) for _ in range(3000)]
    host_stats = [
        (40, sum(rng.random() < rate for _ in range(40))) for rate in failure_rates
    ]
    prior = quality.fit_prior(table(spark, host_stats, "documents long, failures long"))
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(20, rel=0.15),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_filter_handles_edge_case_rows_and_preserves_extra_columns(
    spark, monkeypatch, distributed, broadcast_rows
):
    monkeypatch.setattr("starforge.llm.corpus.BROADCAST_ROWS", broadcast_rows)
    valid_rows = [
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (None, generate_text(2), None),
    ]
    invalid_rows = [
        (1, None, "a"),
        (2, "", None),
        (3, generate_text(3).upper(), "a"),
        (4, generate_text(4).replace(" ", " | "), "b"),
    ]
    docs = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, SCHEMA), "key host kept words"
    )
    result = quality.filter_by_quality(docs)
    assert result.columns == docs.columns
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "key", "host", "kept", "words") for row in valid_rows
    )


def test_handles_empty_input(spark):
    assert quality.evaluate_documents(table(spark, [], SCHEMA)).isEmpty()
