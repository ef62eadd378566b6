"""Test that incremental loads match a full refresh and keep surrogate keys stable."""

import re

import pytest
from starforge.schema import rejected_table
from starforge.warehouse.delta import load_delivery
from tests.extracts import CLEAN_EXTRACTS, write_extracts
from tests.test_plans import recorded_plans

CONTROL_TOTALS = """
    SELECT table_name, loaded_rows, rejected_rows,
           (SELECT coalesce(sum(source_rows), 0)::BIGINT FROM fact_loss_audit
            WHERE fact = table_name AND starts_with(outcome, 'no_')) AS waiting_rows,
           amount_pln
    FROM load_warehouse"""
KEY_COLUMNS = {
    "dim_customer": ["customer_sk", "customer_id", "city"],
    "fact_order_item": ["order_item_sk", "order_id", "order_item_id"],
    "fact_payment": ["payment_sk", "order_id", "customer_sk", "payment_type"],
    "fact_review": ["review_sk", "review_id"],
}


def collect_keys(store):
    return {
        (name, *row)
        for name, columns in KEY_COLUMNS.items()
        for table in (name, rejected_table(name))
        for row in store.read(table).select(columns).collect()
    }


@pytest.mark.usefixtures("distributed")
def test_initial_load_skips_order_semi_join_and_fact_sort(
    spark, tmp_path, target, configure
):
    configure(
        {"spark.sql.ui.explainMode": "simple", "spark.sql.shuffle.partitions": "2"}
    )
    with recorded_plans(spark) as plans:
        log_df = load_delivery(
            spark, write_extracts(tmp_path / "source", **CLEAN_EXTRACTS), target
        )
    assert [
        row.loaded_rows for row in log_df.filter("table_name LIKE 'fact%'").collect()
    ] == [1, 1, 1]
    assert not re.search(
        r"Join \[order_id.*LeftSemi|rangepartitioning\((order|review)_id",
        "".join(plans),
    )
