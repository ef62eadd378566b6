"""Test each distributed operator against a plain Python reference implementation."""

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr

from starforge.operators import baskets, sequences
from starforge.operators.components import connected_components
from starforge.operators.dedup import dedup_rows, keep_first, keep_last
from starforge.operators.filling import backward_fill, forward_fill
from starforge.operators.lookups import exclude_existing_rows
from starforge.operators.numbering import (
    add_running_totals,
    add_surrogate_key,
    count_before,
)
from starforge.operators.quantiles import exact_quantiles
from starforge.operators.series import date_spine, fill_missing_periods
from starforge.operators.spelling import min_rank_within_one_edit

pytestmark = pytest.mark.usefixtures("distributed")

POSITIONS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-(2**17), 2**17)
    | st.integers(2**40 - 9, 2**40 + 9)
)
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def collect_tuples(df, *order_by):
    return [tuple(row) for row in df.orderBy(*order_by).collect()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_gapless_and_ordered(spark, partitions):
    values = Random(1).sample(range(-(10**12), 10**12), 3000)
    df = spark.createDataFrame([(value,) for value in values], "x long").repartition(
        partitions
    )
    assert collect_tuples(add_surrogate_key(df, "sk", ["x"], after=10), "sk") == list(
        enumerate(sorted(values), 11)
    )


def test_surrogate_key_overflow_raises(spark):
    with pytest.raises(OverflowError, match="bigint"):
        add_surrogate_key(spark.range(3), "sk", ["id"], "int", after=2**31 - 3)


def test_running_totals_cross_partitions_and_skip_nulls(spark):
    values = Random(2).choices([None, -5, 0, 3, 10**12], k=500)
    df = spark.createDataFrame(list(enumerate(values)), "at int, x long")
    totals_df = add_running_totals(df, {"sum": col("x")}, ["at"])
    assert [row[2] for row in collect_tuples(totals_df, "at")] == list(
        accumulate(value or 0 for value in values)
    )


def test_count_before_gives_ties_the_same_rank(spark):
    df = spark.createDataFrame([(5,)] * 100 + [(1,), (9,), (9,)], "x int")
    assert collect_tuples(count_before(df, "x", "ahead", descending=True), "x") == [
        (1, 102),
        (5, 2),
        (9, 0),
    ]


@few_examples
@given(
    st.dictionaries(
        POSITIONS,
        st.tuples(st.sampled_from([None, "a"]), st.none() | st.integers(0, 99)),
        min_size=20,
    )
)
def test_forward_and_backward_fill_use_nearest_value_in_group(spark, data):
    rows = [(position, *fields) for position, fields in sorted(data.items())]

    def reference_fill(ordered_rows):
        last_values = {}
        for position, group, value in ordered_rows:
            last_values[group] = last_values.get(group) if value is None else value
            yield position, group, last_values[group]

    df = spark.createDataFrame(rows, "at long, kind string, x int")
    assert collect_tuples(forward_fill(df, "x", "at", ["kind"]), "at") == list(
        reference_fill(rows)
    )
    assert collect_tuples(backward_fill(df, "x", "at", ["kind"]), desc("at")) == list(
        reference_fill(rows[::-1])
    )


def test_deduplication_preserves_nulls(spark):
    rows = [
        (None, 1, None),
        (None, 2, "b"),
        ("k", 3, "c"),
        ("k", 4, None),
        ("k", 5, None),
    ]
    df = spark.createDataFrame(rows, "k string, at int, x string")
    assert collect_tuples(keep_first(df, ["k"], "at"), "at") == [
        (None, 1, None),
        ("k", 3, "c"),
    ]
    assert collect_tuples(keep_last(df, ["k"], "at"), "at") == [
        (None, 2, "b"),
        ("k", 5, None),
    ]
    assert collect_tuples(dedup_rows(df, "at").select("at"), "at") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_tuples(
        exclude_existing_rows(df, df.filter("at IN (1, 4)"), ["k", "x"]).select("at"),
        "at",
    ) == [(2,), (3,)]


def test_date_spine_is_empty_for_reversed_range(spark):
    assert date_spine(
        spark.sql("SELECT DATE '2017-01-02' AS first, DATE '2017-01-01' AS last")
    ).isEmpty()


def test_missing_periods_are_filled_per_series(spark):
    months = [date(2017, month, 1) for month in range(1, 6)]
    rows = [("a", months[0], 7), ("a", months[2], 8), ("b", months[4], 9)]
    series_df = spark.createDataFrame(rows, "k string, m date, n int")
    expected = [
        ("a", months[0], 7),
        ("a", months[1], 0),
        ("a", months[2], 8),
        ("b", months[4], 9),
    ]
    assert (
        collect_tuples(fill_missing_periods(series_df, "m", "1 MONTH", ["k"]), "m")
        == expected
    )


def test_exact_quantiles_match_numpy(spark):
    rng = Random(3)
    groups = {
        "hot": rng.choices([1.5, 1.5, 2.0, 7.25], k=1000),
        None: [rng.random() for _ in range(38)],
        "one": [4.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "at int, k string, x double"
    )
    quantiles = {"low": 0.0, "middle": 0.5, "p95": 0.95, "high": 1.0}
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(df, ["k"], "x", quantiles, "at").collect()
    }
    assert actual == {
        k: pytest.approx((len(v), *np.quantile(v, list(quantiles.values()))))
        for k, v in groups.items()
    }


def test_hot_key_neighbours_match_window_results(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "IF(id % 3 < 2, id % 3, id % 40) AS k", "id AS at", "nullif(id % 7, 0) AS x"
    )
    assert sequences.find_hot_keys(df, "k") is None
    monkeypatch.setattr(sequences, "WINDOW_ROWS", 50)
    hot_keys = sequences.find_hot_keys(df, "k")
    assert collect_tuples(hot_keys, "k") == [(0,), (1,)]
    actual, expected = (
        collect_tuples(sequences.add_neighbours(df, "k", "at", "x", keys), "at")
        for keys in (hot_keys, None)
    )
    assert actual == expected


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_min_rank_within_one_edit_matches_brute_force(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab🙂", repeat=length)
    ]
    words += ["a" * length for length in (63, 64, 65, 67)]
    Random(4).shuffle(words)
    rows = [(rank % 2, word, rank) for rank, word in enumerate(words)]
    df = spark.createDataFrame(rows, "k int, w string, rank int")
    expected = {
        word: min(
            rank
            for rank, other in enumerate(words)
            if rank % 2 == word_rank % 2 and edit_distance(word, other) <= 1
        )
        for word_rank, word in enumerate(words)
    }
    assert {
        row.w: row.rank
        for row in min_rank_within_one_edit(df, ["k"], "w", "rank").collect()
    } == expected


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    edges = [(node, node + 1) for node in range(1999)] + [
        (5000, node) for node in range(5001, 5500)
    ]
    edges += [
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
        (7001, 7000),
        (8000, 8000),
        (9000, None),
    ]
    components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(2000)),
        set(range(5000, 5500)),
        {7000, 7001, 7002},
    ]


def test_pair_counts_are_exact_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "CHUNK_ITEMS", 4)
    rng = Random(5)
    basket_items = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 17, 1, 1] + [3] * 30
    ]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )
    assert (
        collect_tuples(
            baskets.find_frequent_pairs(
                spark.createDataFrame(rows, "basket int, item int")
            ),
            "a",
            "b",
        )
        == expected
    )


def test_large_basket_avoids_quadratic_pair_generation(spark):
    """Self-joining the basket that contains every item would produce five billion rows."""
    basket_items_df = spark.range(100_000).selectExpr(
        "explode(array(-1, id DIV 2)) AS basket", "id AS item"
    )
    summary_df = (
        baskets.find_frequent_pairs(basket_items_df)
        .groupBy(expr("b - a"), "together")
        .count()
    )
    assert collect_tuples(summary_df, "count") == [(1, 2, 50_000)]
