from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm.line_dedup import remove_repeated_blocks
from starforge.llm.patience import patience_diff
from starforge.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    collect_by_doc_id,
    numbered,
    generate_text,
    table,
    with_conflicting_columns,
)

A, B, C, D, E = (generate_text(seed, 8) for seed in "ABCDE")


def test_diff_anchors_on_unique_lines_first():
    assert patience_diff([0, 0, 0, 1, 2], [1, 2, 0, 0, 0]) == [(3, 0), (4, 1)]
    assert patience_diff([7, 0, 1, 0, 8], [9, 0, 1, 0, 6]) == [(1, 1), (2, 2), (3, 3)]


@given(*[st.lists(st.integers(0, 8), max_size=25)] * 2)
def test_diff_matches_equal_lines_in_order(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert bool(matches) == bool(set(left) & set(right))


@pytest.mark.parametrize("rare_limit", [1, 100])
def test_removes_duplicate_blocks_from_later_documents(spark, distributed, rare_limit):
    cases = [
        ([A, "}", B, C, "ok", A], [A, "}", B, C, "ok", A]),
        ([D, A, "", "}", f"  {B}\r", "new"], [D, "new"]),
        (["}", E, "ok"], ["}", E, "ok"]),
        ([C, "moved", B, "twice", A, "and", A], ["moved", "twice", "and"]),
        ([A, "}", B, C, "ok", A], [""]),
    ]
    result = remove_repeated_blocks(
        numbered(spark, ["\n".join(lines) for lines, _ in cases]), rare_limit=rare_limit
    )
    rows = sorted(result.collect())
    assert [row.text.split("\n") for row in rows] == [expected for _, expected in cases]
    assert [row.n_lines_removed for row in rows] == [0, 4, 0, 4, 6]


def test_removes_block_of_short_lines_across_page_boundaries(spark):
    lines = [str(i) for i in range(60_000)]
    texts = [
        "\n".join(lines),
        "\n".join(["first", *lines[63:59_970], "last"]),
        "\n".join(lines[::-1][:300]),
    ]
    assert collect_by_doc_id(
        remove_repeated_blocks(numbered(spark, texts)), "text"
    ) == [texts[0], "first\nlast", texts[2]]


def test_query_keeps_long_lines_only_in_first_document(spark, realistic):
    deduped_texts = dict(
        deduplicated_lines(spark, realistic).select("doc_id", "text").collect()
    )
    seen = set()
    for row in sorted(spark.read.parquet(f"{realistic}/documents.parquet").collect()):
        lines, deduped_lines = row.text.split("\n"), deduped_texts[row.doc_id].split(
            "\n"
        )
        assert [line for line in deduped_lines if line and line not in seen] == [
            line for line in lines if line not in seen
        ]
        assert not [line for line in deduped_lines if len(line) >= 20 and line in seen]
        seen.update(lines)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, f"{A}\n{B}"),
        (2, A),
        (2, A),
        (3, f"{A}\n{C}"),
        (3, f"{A}\n{C}"),
        (4, None),
        (5, ""),
    ]
    tied_rows = [(6, f"{D}\none"), (6, f"{D}\ntwo")]
    docs = with_conflicting_columns(
        table(spark, rows + tied_rows),
        "key rank lines n_lines_removed_key a.b n_lines_removed",
    )
    result = remove_repeated_blocks(docs)
    assert result.columns == docs.columns
    actual = result.collect()
    counts_without_ties = Counter(row[:2] for row in actual if row.doc_id != 6)
    assert counts_without_ties == {
        (None, B): 1,
        (2, A): 2,
        (3, C): 2,
        (4, None): 1,
        (5, ""): 1,
    }
    assert sorted(row.n_lines_removed for row in actual if row.doc_id == 6) == [0, 1]
    assert {row[2:7] for row in actual} == {
        ("key", "rank", "lines", "n_lines_removed_key", "a.b")
    }


def test_handles_empty_input(spark):
    assert remove_repeated_blocks(table(spark, [])).isEmpty()
