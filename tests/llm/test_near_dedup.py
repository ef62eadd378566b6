import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starforge.llm import near_dedup
from starforge.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from starforge.llm.queries import near_duplicate_groups
from starforge.llm.sketches import Similarity, Tile
from tests.compare import assert_same_table
from tests.llm.corpora import (
    collect_by_doc_id,
    numbered,
    generate_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
    words,
)


def make_near_duplicates(seed, n_words, n_copies):
    """Return copies of a text with up to about 10% of words replaced, so many pairs are near the threshold."""
    rng = random.Random(seed)
    base_words = words(seed, n_words)
    rates = [rng.uniform(0, 0.1) for _ in range(n_copies)]
    return [
        " ".join(
            f"w{rng.randrange(9)}" if rng.random() < rate else word
            for word in base_words
        )
        for rate in rates
    ]


def brute_force_clusters(texts, width, threshold_pct):
    sequences = [tuple(text.split()) for text in texts]
    shingles = [
        {
            tokens[start : start + width]
            for start in range(max(len(tokens) - width + 1, 1))
        }
        for tokens in sequences
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_query_matches_reference_sql(spark, realistic):
    assert_same_table(
        near_duplicate_groups(spark, realistic),
        run_reference_sql("near_duplicate_groups", realistic),
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_docs"), [(2, 80, 12), (5, 70, 256)]
)
def test_groups_match_brute_force_within_and_across_blocks(
    spark, width, percent, block_docs
):
    texts = [
        text
        for length in (6, 14, 40, 300)
        for text in make_near_duplicates(length, length, 80)
    ]
    random.Random(0).shuffle(texts)
    groups = group_near_duplicates(
        numbered(spark, texts), Similarity(width, percent), block_docs
    )
    assert collect_by_doc_id(groups, "component_id") == brute_force_clusters(
        texts, width, percent
    )


def test_skips_cross_block_comparison_when_documents_only_share_a_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup, "_across_blocks", lambda *_: pytest.fail("all blocks were compared")
    )
    # With 14 unique words each, two texts have a bigram Jaccard similarity of 78%.
    suffixes = (
        " ".join(f"w{doc_id}x{pos}" for pos in range(14 + doc_id % 40))
        for doc_id in range(200)
    )
    texts = [f"{generate_text('passage', 100)} {suffix}" for suffix in suffixes]
    texts += [text + " more" for text in texts[:20]]
    groups = group_near_duplicates(
        numbered(spark, texts), Similarity(shingle_words=2), block_docs=10
    )
    assert collect_by_doc_id(groups, "component_id") == [*range(200), *range(20)]


def test_regrouping_preserves_pair_at_exact_threshold(spark):
    # The first two texts have a Jaccard similarity of 8/10. The third reaches at most 8/11 with either.
    texts = ["a b c d e f g h x", "a b c d e f g h y", "a b c d e f g h v w", "a z"]
    rows = [
        (node, node, len(text.split()), text.encode())
        for node, text in enumerate(texts)
    ]
    nodes = table(
        spark, rows, "node long, component long, n_shingles long, text binary"
    )
    members = near_dedup._regroup_by_rarest_shingles(
        nodes, nodes.select("node", "text"), Similarity(shingle_words=1)
    )
    assert sorted((row.pivot, row.node) for row in members.collect()) == [
        (0, 0),
        (0, 1),
    ]


def test_grouping_handles_threshold_transitive_matches_and_very_long_texts(spark):
    long_text = generate_text(1, 150_000)
    texts = ["a b c d e", "A\tb c d e\nf", "b c d e f", "a b c d", "É", "é", "x", " X "]
    texts += [long_text, long_text + " end", long_text[:600_000]]
    groups = sorted(
        group_near_duplicates(
            numbered(spark, texts), Similarity(shingle_words=2)
        ).collect()
    )
    assert [row.component_id for row in groups] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 10]
    assert [row.n_shingles for row in groups[:8]] == [4, 5, 4, 3, 1, 1, 1, 1]


def test_jaccard_estimates_match_union_sketch():
    similarity = Similarity(shingle_words=2, sketch_size=16)
    texts = [
        text.encode()
        for text in make_near_duplicates(1, 14, 6) + make_near_duplicates(1, 90, 6)
    ]
    sketches = [set(similarity.sketch(text)[1].tolist()) for text in texts]
    tile = Tile(texts, similarity, 0.0)
    for i, sketch in enumerate(sketches):
        expected = [
            np.mean([value in sketch & other for value in sorted(sketch | other)[:16]])
            for other in sketches
        ]
        assert tile._estimates(i).tolist() == pytest.approx(expected)


def test_keeps_one_row_per_group_with_edge_case_rows(spark, monkeypatch, distributed):
    monkeypatch.setattr("starforge.llm.corpus.BROADCAST_ROWS", 0)
    text = generate_text(1)
    other_text = generate_text(2)
    expected_rows = [
        (2, text),
        (None, other_text),
        (3, None),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    duplicate_rows = [(2, text), (None, text), (9, text + " more"), (None, other_text)]
    duplicate_rows += [(doc_id, text) for doc_id in range(10, 900)]
    docs = with_conflicting_columns(
        table(spark, duplicate_rows + expected_rows),
        "key place kept node text_print a.b",
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert Counter(row[:2] for row in result.collect()) == Counter(expected_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()
