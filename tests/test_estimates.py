"""Test approximate aggregations and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starforge import TableStore
from starforge.quality.losses import fact_loss_audit
from starforge.quality.trials import (
    SAMPLED_EXTRACTS,
    HOT_KEY_COLUMNS,
    approx_hot_keys,
    sample_orders,
)
from starforge.reports.customers import approx_buyers
from starforge.reports.products import approx_price_quantiles
from starforge.schema import FACTS
from starforge.sqltext import with_dependency_ctes
from tests.compare import run_sql, sorted_rows
from tests.extracts import read_rows


@pytest.fixture(params=["messy", "realistic", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_buyers_is_within_tolerance_at_every_cube_level(spark, source):
    statement = """SELECT state, month, count(DISTINCT customer_unique_id)
                   FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM raw_orders)
                   JOIN first_accounts USING (customer_id)
                   WHERE state IS NOT NULL AND month IS NOT NULL AND customer_unique_id IS NOT NULL
                   GROUP BY CUBE (state, month) HAVING count(*) > 0"""
    exact = sorted_rows(run_sql(with_dependency_ctes(statement), source))
    expected = [
        (state, month, pytest.approx(buyers, rel=0.05, abs=1))
        for state, month, buyers in exact
    ]
    assert sorted_rows(approx_buyers(spark, source)) == expected


def test_price_quantile_rank_error_is_within_one_percent(spark, source):
    statement = """SELECT product_category_name, list(price ORDER BY price)
                   FROM raw_order_items LEFT JOIN (
                       SELECT * FROM raw_products QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
                   ) USING (product_id)
                   WHERE price IS NOT NULL GROUP BY ALL"""
    exact = dict(sorted_rows(run_sql(statement, source)))
    estimates = approx_price_quantiles(spark, source).collect()
    assert {row.category: row["items"] for row in estimates} == {
        name: len(prices) for name, prices in exact.items()
    }
    for category, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in exact[category]
            assert bisect_left(exact[category], value) <= (quantile + 0.01) * count + 1
            assert bisect_right(exact[category], value) >= (quantile - 0.01) * count - 1


def test_approx_hot_keys_reports_all_frequent_keys_and_no_rare_keys(spark, source):
    hot_keys = approx_hot_keys(spark, source).collect()
    for name, column in HOT_KEY_COLUMNS:
        exact = Counter(
            str(row[column])
            for row in read_rows(source, name)
            if row[column] is not None
        )
        total_rows = exact.total()
        reported = {
            row.key_value: row
            for row in hot_keys
            if (row.table_name, row.column_name) == (name, column)
        }
        assert {
            value for value, count in exact.items() if count >= 0.01 * total_rows
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total_rows
            assert (
                abs(row.estimated_rows - exact[value])
                <= 0.005 * total_rows
                <= exact[value]
            )


def test_sample_contains_exactly_the_rows_of_sampled_orders(spark, source, target):
    sampled = {
        row.order_id: row for row in sample_orders(spark, source, target).collect()
    }
    num_orders = len(
        {row["order_id"] for row in read_rows(source, "raw_orders")} - {None}
    )
    assert abs(len(sampled) - 0.1 * num_orders) <= 1.5 * math.sqrt(num_orders) + 1
    for name, count_column in SAMPLED_EXTRACTS.items():
        expected = {
            row["row_no"]: row
            for row in read_rows(source, name)
            if row["order_id"] in sampled
        }
        assert {row["row_no"]: row for row in read_rows(target, name)} == expected
        assert Counter(
            {order_id: row[count_column] for order_id, row in sampled.items()}
        ) == Counter(row["order_id"] for row in expected.values())
    assert set(sampled) <= {
        row.order_id for row in sample_orders(spark, source, fraction=0.3).collect()
    }


def test_loss_audit_accounts_for_every_source_row(spark, messy, target):
    outcomes = fact_loss_audit(spark, messy, target).collect()
    kept_counts = {
        row.fact: row.source_rows for row in outcomes if row.outcome == "kept"
    }
    for fact, name in zip(FACTS, ("raw_order_items", "raw_payments", "raw_reviews")):
        lost_rows = [
            row.asDict()
            for row in TableStore(spark, target)
            .read(f"lost_{fact}")
            .drop("outcome")
            .collect()
        ]
        source_rows = read_rows(messy, name)
        assert all(row in source_rows for row in lost_rows)
        assert kept_counts[fact] + len(lost_rows) == len(source_rows)
