"""Test that incremental merges match a full build regardless of batch boundaries or replays."""

from datetime import date
from functools import partial

import pytest

from starforge import TableStore, build_star
from starforge.incremental import dimensions, facts
from starforge.incremental.deliveries import (
    split_at_positions,
    split_in_half,
    split_evenly,
    merge_in_order,
)
from starforge.operators import sequences
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import ExtractError
from starforge.sqltext import sql_for, with_dependency_ctes
from starforge.warehouse.tables import fact_order_item
from tests.compare import assert_matches_sql, data_file_mtimes, sorted_rows
from tests.extracts import read_rows


def make_uneven_deliveries(spark, source, name):
    """Split an extract into an empty batch, a single-row batch and two larger batches."""
    positions = sorted(row["row_no"] for row in read_rows(source, name))
    return split_at_positions(
        Extracts(spark, source)[name],
        [None, positions[0], positions[-20], positions[-1]],
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7])
def test_splitting_into_batches_preserves_row_count(spark, count):
    df = spark.range(count).selectExpr(f"{2**63 - 8} + id AS row_no")
    assert [batch.rows.count() for batch in split_in_half(df)] == [
        count // 2,
        count - count // 2,
    ]
    assert sum(batch.rows.count() for batch in split_evenly(df, 3)) == count


def test_rejects_csv_extracts_without_stable_row_numbers(spark, tmp_path, target):
    (tmp_path / "raw_customers.csv").write_text(
        "id,person,zip,city,state\nc,u,1,a,SP\n"
    )
    with pytest.raises(ExtractError, match="numbered anew"):
        dimensions.dim_customer_history(spark, str(tmp_path), target)


def test_customer_keys_are_stable_across_replayed_and_overlapping_batches(
    spark, messy, target
):
    batches = make_uneven_deliveries(spark, messy, "raw_customers")
    full_load = split_evenly(Extracts(spark, messy)["raw_customers"], 1)
    store = TableStore(spark, target)
    stored_df = merge_in_order(
        store,
        "dim_customer",
        batches[:3] + batches[:3] + full_load,
        dimensions.append_customers,
    )
    assert_matches_sql(stored_df.drop("delivery"), sql_for("dim_customer"), messy)
    assert store.version == 4


@pytest.mark.parametrize("window_rows", [3, 1000])
def test_customer_history_is_independent_of_batch_boundaries(
    spark, messy, target, monkeypatch, window_rows
):
    monkeypatch.setattr(sequences, "WINDOW_ROWS", window_rows)
    batches = make_uneven_deliveries(spark, messy, "raw_customers")
    stored_df = merge_in_order(
        TableStore(spark, target),
        "dim_customer_history",
        batches * 2,
        dimensions.extend_history,
    )
    assert_matches_sql(stored_df, sql_for("dim_customer_history"), messy)


def test_product_upsert_is_independent_of_batch_boundaries(
    spark, messy, target, monkeypatch
):
    monkeypatch.setattr(sequences, "WINDOW_ROWS", 3)
    merge = partial(
        dimensions.upsert_products,
        translation=Extracts(spark, messy)["category_translation"],
    )
    batches = make_uneven_deliveries(spark, messy, "raw_products")
    stored_df = merge_in_order(
        TableStore(spark, target), "dim_product_current", batches * 2, merge
    )
    assert_matches_sql(stored_df.drop("row_no"), sql_for("dim_product_upsert"), messy)


def test_retrying_interrupted_payment_append_creates_no_duplicates(
    spark, messy, target
):
    append = partial(
        facts.append_payments, headers=build_star(spark, messy).payment_headers()
    )
    batches = make_uneven_deliveries(spark, messy, "raw_payments")

    def append_then_fail(transaction, batch_df, batch_number):
        append(transaction, batch_df, batch_number)
        if batch_number == 4:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        merge_in_order(
            TableStore(spark, target),
            facts.PAYMENT_FACT_TABLE,
            batches,
            append_then_fail,
        )
    mtimes_before = data_file_mtimes(target)
    stored_df = merge_in_order(
        TableStore(spark, target), facts.PAYMENT_FACT_TABLE, batches, append
    )
    assert_matches_sql(stored_df.drop("delivery"), sql_for("fact_payment"), messy)
    assert mtimes_before.items() <= data_file_mtimes(target).items()


def test_inferred_members_are_inserted_once_and_preserve_existing_rows(
    spark, messy, target
):
    for _ in range(2):
        members_df = dimensions.inferred_members(spark, messy, target)
        assert_matches_sql(members_df, sql_for("inferred_members"), messy)
    stored_df = TableStore(spark, target).read("dim_customer")
    assert_matches_sql(
        stored_df.filter("inferred IS NULL").drop("inferred"),
        sql_for("dim_customer"),
        messy,
    )
    inferred_rows = sorted_rows(
        stored_df.filter("inferred").select("customer_id", "customer_sk")
    )
    assert (
        inferred_rows
        == sorted_rows(
            members_df.filter("dimension = 'dim_customer'").select("natural_id", "sk")
        )
        != []
    )


def test_fact_delivery_merge_is_idempotent(spark, messy, target):
    first_df = facts.fact_delivery_merge(spark, messy, target)
    statuses = sorted_rows(TableStore(spark, target).read(facts.STATUS_DIM_TABLE))
    assert [key for key, _ in statuses] == list(range(1, len(statuses) + 1))
    assert statuses[-1][1] == "returned"
    mtimes_before = data_file_mtimes(f"{target}/{facts.ITEM_FACT_TABLE}")
    second_df = facts.fact_delivery_merge(spark, messy, target)
    assert (
        second_df.filter("changed").isEmpty()
        and not first_df.filter("changed").isEmpty()
    )
    assert sorted_rows(second_df.drop("changed")) == sorted_rows(
        first_df.drop("changed")
    )
    assert data_file_mtimes(f"{target}/{facts.ITEM_FACT_TABLE}") == mtimes_before


def test_month_reload_overwrites_only_the_target_partition(spark, messy, target):
    star = build_star(spark, messy)
    store = TableStore(spark, target)
    items_df = star.attach_month(star[facts.ITEM_FACT_TABLE])
    duplicates_df = items_df.filter("month = '2017-10-01'")
    assert not duplicates_df.isEmpty()
    store.save(facts.ITEM_FACT_TABLE, items_df.union(duplicates_df), ["month"])
    mtimes_before = data_file_mtimes(target)
    facts.fact_month_reload(spark, messy, target, date(2017, 10, 20))
    assert {
        path.parent.name
        for path in data_file_mtimes(target).keys() - mtimes_before.keys()
    } == {"month=2017-10-01"}
    stored_df = TableStore(spark, target).read(facts.ITEM_FACT_TABLE)
    assert_matches_sql(
        stored_df.select(star[facts.ITEM_FACT_TABLE].columns),
        sql_for("fact_order_item"),
        messy,
    )


def test_corrections_apply_to_unpartitioned_fact_table(spark, messy, target):
    initial_rows = sorted_rows(fact_order_item(spark, messy, target))
    assert_matches_sql(
        facts.fact_delivery_merge(spark, messy, target),
        sql_for("fact_delivery_merge"),
        messy,
    )
    months = facts.fact_month_reload(spark, messy, target, date(2017, 10, 1)).collect()
    assert sum(month["items"] for month in months) == len(initial_rows)


def test_fx_restatement_updates_only_rates_and_pln_amounts_and_is_idempotent(
    spark, messy, target
):
    assert not facts.fx_restatement(spark, messy, target).isEmpty()
    store = TableStore(spark, target)
    fact_sql = """SELECT p.* REPLACE (round_even((value_brl * revised_rate) * 100, 0) / 100 AS value_pln)
                  FROM fact_payment p JOIN dim_fx USING (fx_sk) JOIN daily_rates USING (date)"""
    assert_matches_sql(
        store.read(facts.PAYMENT_FACT_TABLE).drop("month"),
        with_dependency_ctes(fact_sql),
        messy,
    )
    rates_sql = "SELECT date, revised_rate AS rate FROM daily_rates"
    assert_matches_sql(
        store.read("dim_fx").drop("fx_sk"), with_dependency_ctes(rates_sql), messy
    )
    assert facts.fx_restatement(spark, messy, target).isEmpty()
