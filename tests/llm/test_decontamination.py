import random
from collections import Counter

import pytest

from starforge.llm import decontamination
from starforge.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    drop_leaks,
    mark_leaks,
)
from starforge.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    collect_by_doc_id,
    numbered,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        next_costs = [row]
        for col, text_char in enumerate(text):
            next_costs.append(
                min(
                    costs[col] + (text_char != pattern_char),
                    costs[col + 1] + 1,
                    next_costs[-1] + 1,
                )
            )
        costs = next_costs
    return min(costs)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("part_size", [80, 2**17])
def test_qgram_filter_and_banded_alignment_match_full_alignment(monkeypatch, part_size):
    monkeypatch.setattr(decontamination, "_PART_SIZE", part_size)
    rng = random.Random(part_size)
    rule = MatchRule(window=16, edits=3, q=3, min_chars=10)
    items = [
        "".join(rng.choices("abcd", k=length)) for length in (10, 12, 16, 21, 27)
    ] + ["abc" * 8]
    index = BenchmarkIndex(enumerate(items), rule)
    for _ in range(60):
        padding = [
            "".join(rng.choices("abcd", k=rng.choice([0, 5, 70]))) for _ in range(2)
        ]
        text = apply_random_edits(rng, rng.choice(items), rng.randrange(7)).join(
            padding
        )
        expected = {}
        for item_id, item in enumerate(items):
            width = min(len(item), 16)
            distances = [
                substring_edit_distance(item[start : start + width], text)
                for start in range(len(item) - width + 1)
            ]
            starts = [
                start
                for start, distance in enumerate(distances)
                if distance <= width * 3 // 16
            ]
            if starts:
                covered = {
                    start + offset for start in starts for offset in range(width)
                }
                expected[item_id] = (min(distances), len(covered) / len(item))
        assert {leak[0]: leak[1:3] for leak in index.search(text)} == expected


@pytest.mark.parametrize("block_chars", [400, 1_000_000])
def test_detects_fuzzy_and_partial_matches_regardless_of_block_size(spark, block_chars):
    items = [generate_text(f"item{item_id}", 30) for item_id in range(4)]
    item_with_typos = "".join(
        "x" if pos % 15 == 0 else char for pos, char in enumerate(items[2])
    )
    texts = [
        f"😀 {items[0]}. {generate_text(1)}",
        generate_text(2, 50_000) + " " + items[1].upper().replace(" ", ",\n "),
        f"{generate_text(3)} {item_with_typos} {items[0]}",
        f"{generate_text(4)} {items[3][40:110]} {generate_text(5)}",
        generate_text(6, 2000),
    ]
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    leaks = collect_by_doc_id(
        mark_leaks(numbered(spark, texts), benchmark, block_chars=block_chars), "leaks"
    )
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [0],
        [1],
        [0, 2],
        [3],
        [],
    ]
    assert tuple(leaks[0][0]) == (0, 0, 1.0, 2, 2 + len(items[0]))
    assert (
        leaks[1][0].stop == len(texts[1])
        and leaks[2][1].edits == 3
        and leaks[3][0].coverage < 0.5
    )


def test_query_finds_all_verbatim_leaks_with_few_extra_matches(spark, realistic):
    items = [
        row.text.lower()
        for row in spark.read.parquet(f"{realistic}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{realistic}/documents.parquet").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text.lower() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, realistic).filter("contaminated").collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    benchmark = table(
        spark,
        [(None, item), (None, item), (1, None), (2, ""), (3, "ka lo"), (4, "z" * 5000)],
        ITEMS_SCHEMA,
    )
    clean_rows = [(1, None), (2, ""), (None, "ka lo"), (None, "ka lo")]
    docs = with_conflicting_columns(
        table(spark, [*clean_rows, (1, item), (None, item), (5, "z" * 20_000)]),
        "leaks item_id",
    )
    result = drop_leaks(docs, benchmark)
    assert result.columns == docs.columns
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "leaks", "item_id") for row in clean_rows
    )
    assert [
        leak.item_id
        for leak in mark_leaks(numbered(spark, [item]), benchmark).first().leaks
    ] == [None]


def test_handles_empty_inputs(spark):
    assert drop_leaks(
        table(spark, []), table(spark, [(1, generate_text(1))], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        drop_leaks(
            numbered(spark, [generate_text(1)]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_rule_when_qgram_filter_could_miss_matches():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchRule(window=30, edits=4, q=8)
