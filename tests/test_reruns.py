"""Test jobs rerun on extracts with new rows, or after other jobs on the same target. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from starforge import TableStore, open_star
from starforge.incremental import dimensions, facts
from starforge.incremental.items import fact_order_item_incremental
from starforge.quality.constraints import foreign_key_violations
from starforge.schema import DIMENSIONS, TABLES, table_specs
from starforge.sources.layouts import ORDER_COLUMNS
from starforge.sqltext import sql_for, with_dependency_ctes
from starforge.warehouse import tables
from starforge.warehouse.release import quarantine_release
from tests.compare import assert_matches_sql, run_sql, sorted_rows
from tests.extracts import (
    CLEAN_EXTRACTS,
    DAY,
    with_extra_rows,
    numbered,
    write_extracts,
)

LATER = datetime(2017, 2, 1)
EARLIER = datetime(2016, 12, 30)
EXTENDED_EXTRACTS = with_extra_rows(
    CLEAN_EXTRACTS,
    raw_customers=[("d", "v", 2, "vila", "RJ")],
    raw_sellers=[("t", 2, "vila", "RJ")],
    raw_geolocation=[(2, -22.9, -43.2, "vila", "RJ")],
    raw_products=[("q", *[None] * 8)],
    raw_orders=[("n", "d", "approved", LATER, None, None)],
    raw_order_items=[("n", 1, "q", "t", 20.0, 2.0)],
    raw_payments=[("n", "card", 1, 22.0)],
    raw_reviews=[("k", "n", 4, None, EARLIER, None)],
    fx_payloads=[('{"rates": [{"effectiveDate": "2017-02-01", "mid": 3}]}',)],
)


def test_fact_rebuild_on_extended_extracts_preserves_rows_and_keys(
    spark, tmp_path, target
):
    tables.fact_order_item(
        spark, write_extracts(tmp_path / "first", **CLEAN_EXTRACTS), target
    )
    before = TableStore(spark, target)
    extended_source = write_extracts(tmp_path / "grown", **EXTENDED_EXTRACTS)
    for job, column, expected in (
        (tables.fact_review, "score", [("n", 2, 4), ("o", 1, 5)]),
        (tables.fact_payment, "value_pln", [("n", 2, 66.0), ("o", 1, 22.0)]),
        (tables.fact_order_item, "price_pln", [("n", 2, 60.0), ("o", 1, 20.0)]),
    ):
        assert (
            sorted_rows(
                job(spark, extended_source, target).select(
                    "order_id", "customer_sk", column
                )
            )
            == expected
        )
    after = TableStore(spark, target)
    for name in DIMENSIONS:
        assert {row[:2] for row in before.read(name).collect()} <= {
            row[:2] for row in after.read(name).collect()
        }


@pytest.mark.parametrize(
    ("job", "extract", "column", "expected"),
    [
        (
            facts.fact_payment_incremental,
            "raw_payments",
            "value_pln",
            [(1, 22.0), (2, 66.0)],
        ),
        (
            fact_order_item_incremental,
            "raw_order_items",
            "price_pln",
            [(1, 20.0), (2, 60.0)],
        ),
    ],
)
def test_early_arriving_fact_is_loaded_once_order_arrives(
    spark, tmp_path, target, job, extract, column, expected
):
    assert (
        job(
            spark,
            write_extracts(
                tmp_path / "early",
                **CLEAN_EXTRACTS | {extract: EXTENDED_EXTRACTS[extract]},
            ),
            target,
        ).count()
        == 1
    )
    stored_df = job(
        spark, write_extracts(tmp_path / "grown", **EXTENDED_EXTRACTS), target
    )
    assert sorted_rows(stored_df.select(stored_df.columns[0], column)) == expected


def test_missing_price_index_is_filled_across_batches(spark, tmp_path):
    """January has no price index. The inflation adjustment factor is 4 for December and 2 for February."""
    item_keys = [("o", 1), ("e", 1), ("n", 1), ("o", 2), ("e", 1), ("o", 3)]
    extracts = with_extra_rows(
        EXTENDED_EXTRACTS, raw_orders=[("e", "c", "new", EARLIER, None, None)]
    ) | {
        "raw_order_items": numbered(
            *((*item_key, "p", "s", 10.0, 0.0) for item_key in item_keys)
        ),
        "inflation": [("12/2016", 0.0), ("02/2017", 100.0), ("03/2017", 100.0)],
    }
    stored_df = fact_order_item_incremental(spark, write_extracts(tmp_path, **extracts))
    assert sorted_rows(
        stored_df.select("order_item_sk", "price_brl_real", "delivery")
    ) == [*((1, 40.0, 1), (2, 40.0, 2), (3, 20.0, 2), (4, 20.0, 3), (5, 40.0, 3))]


MAINTENANCE_JOBS = [
    tables.dim_customer,
    dimensions.inferred_members,
    dimensions.dim_customer_incremental,
    facts.fx_restatement,
    facts.fact_payment_incremental,
    facts.fact_delivery_merge,
]


@pytest.mark.parametrize(
    "jobs", [MAINTENANCE_JOBS, MAINTENANCE_JOBS[::-1]], ids=["forwards", "backwards"]
)
def test_maintenance_jobs_share_one_target(spark, tmp_path, target, jobs):
    revised_rate = ('{"rates": [{"effectiveDate": "2017-02-01", "mid": 4}]}',)
    orphan_order = ("x", "stranger", "new", DAY, None, None)
    source = write_extracts(
        tmp_path / "source",
        **with_extra_rows(
            EXTENDED_EXTRACTS, fx_payloads=[revised_rate], raw_orders=[orphan_order]
        ),
    )
    for job in jobs:
        result = job(spark, source, target).toArrow()
        assert (
            result.num_rows
            and result.schema.names
            == run_sql(sql_for(job.__name__), source).schema.names
        )
    payments_df = (
        TableStore(spark, target).read("fact_payment").select("order_id", "value_pln")
    )
    assert sorted_rows(payments_df) == [("n", 88.0), ("o", 22.0)]


def test_late_arriving_file_does_not_overwrite_newer_data(spark, tmp_path, target):
    for file_no, (exported_at, status) in enumerate(
        [(LATER, "returned"), (DAY, "shipped")]
    ):
        files = [(file_no, exported_at, f"{','.join(ORDER_COLUMNS)}\no,c,{status},,,")]
        source = write_extracts(tmp_path / status, **CLEAN_EXTRACTS, order_files=files)
        merged_df = facts.fact_delivery_merge(spark, source, target)
        assert sorted_rows(merged_df.select("status", "changed")) == [
            ("returned", file_no == 0)
        ]


def test_corrections_release_quarantined_rows_incrementally(spark, tmp_path, target):
    """Customer 2 and seller 2 are rejected. The first customer correction, made through a duplicate record, fails."""
    invalid_extracts = EXTENDED_EXTRACTS | {
        "raw_customers": numbered(
            CLEAN_EXTRACTS["raw_customers"][0][1:], *[("d", "v", 2, "vila", "Rio")] * 2
        ),
        "raw_sellers": numbered(
            CLEAN_EXTRACTS["raw_sellers"][0][1:], ("t", None, "vila", "RJ")
        ),
        "seller_changes": [
            (5, LATER, True, 2, *[None] * 4),
            (6, DAY, False, 2, "t", 2, "vila", "RJ"),
        ],
    }
    changes = [
        (1, DAY, False, 3, "d", "v", 2, None, "RJ"),
        (2, LATER, False, 2, "d", "v", 2, "vila", "RJ"),
    ]
    first_source = write_extracts(
        tmp_path / "first", **invalid_extracts, customer_changes=changes[:1]
    )
    assert sorted_rows(quarantine_release(spark, first_source, target)) == [
        ("dim_customer", 2, 1, False, "null", "city", None),
        ("dim_seller", 2, 5, False, "null", "zip", None),
        ("fact_payment", 2, None, False, "orphan", "customer_sk", None),
        ("fact_review", 2, None, False, "orphan", "customer_sk", None),
    ]
    second_source = write_extracts(
        tmp_path / "second", **invalid_extracts, customer_changes=changes
    )
    for _ in range(2):
        assert sorted_rows(
            quarantine_release(spark, second_source, target, database="repaired")
        ) == [
            ("dim_customer", 2, 2, True, None, None, None),
            ("dim_seller", 2, 5, False, "null", "zip", None),
            ("fact_payment", 2, None, True, None, None, Decimal("66.00")),
            ("fact_review", 2, None, True, None, None, None),
        ]
    payments_df = spark.table("repaired.fact_payment").join(
        spark.table("repaired.dim_customer"), "customer_sk"
    )
    assert sorted_rows(payments_df.select("state", "value_pln")) == [
        ("RJ", 66),
        ("SP", 22),
    ]


def test_quarantine_release_reports_all_rejected_rows_and_preserves_referential_integrity(
    spark, messy, target
):
    report_df = quarantine_release(spark, messy, target)
    rejected_sql = with_dependency_ctes("SELECT table_name, sk FROM quarantine_rows")
    assert_matches_sql(report_df.select("table_name", "sk"), rejected_sql, messy)
    assert not report_df.filter("released AND table_name = 'fact_order_item'").isEmpty()
    stored_tables = open_star(spark, target).tables(*TABLES)
    assert {
        row.violations
        for row in foreign_key_violations(stored_tables, table_specs()).collect()
    } == {0}
