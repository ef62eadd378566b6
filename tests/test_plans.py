"""Test the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from starforge import build_star
from starforge.operators.lookups import lookup_first_key
from starforge.plans.star import draft_star
from starforge.quality.profiles import preview_tables
from starforge.reports.payments import order_rate_asof
from starforge.reports.products import top_products
from starforge.schema import DIMENSIONS, FACTS
from starforge.sqltext import sql_for
from starforge.streaming.tables import stream_fact_payment
from starforge.streaming.totals import stream_daily_sales, stream_review_scores
from tests.compare import assert_matches_sql


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("distributed")
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_facts_do_not_depend_on_partitioning_or_session_config(
    spark, messy, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi, "spark.sql.shuffle.partitions": "5"})
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    for name, table in build_star(spark, messy).tables(*FACTS).items():
        assert_matches_sql(table, sql_for(name), messy)


@pytest.mark.usefixtures("distributed")
def test_skew_join_optimization_applies_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    sales_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS seller", "xxhash64(id) AS amount"
    )
    sellers_df = spark.range(2000).selectExpr("id % 1000 AS seller", "id AS sk")
    totals_df = (
        lookup_first_key(sales_df, sellers_df, ["seller"], "sk")
        .groupBy("seller")
        .agg(F.max("amount"), F.max("sk"))
    )
    assert "skew=true" in final_plan(totals_df)


@pytest.mark.usefixtures("distributed")
def test_fact_plans_avoid_python_udfs_cross_joins_and_single_partitions(spark, messy):
    star = draft_star(spark, messy)
    for fact_df in (star.nominal_items(), star["fact_payment"], star["fact_review"]):
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition|Window", final_plan(fact_df)
        )


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    spark.range(1).count()
    baseline_id = iter_executions().next().executionId()
    yield plans
    newest_first = iter_executions()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription().split("== Initial Plan ==")[0])


@pytest.mark.usefixtures("distributed")
def test_fact_order_item_sorts_once_and_uses_only_equi_joins(spark, messy, configure):
    configure({"spark.sql.ui.explainMode": "simple"})
    star = build_star(spark, messy)
    star.tables(*DIMENSIONS)
    with recorded_plans(spark) as plans:
        star["fact_order_item"].collect()
    assert not re.search("Python|Cartesian|NestedLoop", "".join(plans))
    assert "".join(plans).count("Exchange rangepartitioning") == 1
    assert "".join(plans).count("Exchange hashpartitioning(order_id") <= 4


@pytest.mark.usefixtures("distributed")
def test_preview_avoids_global_sort_of_fact_tables(spark, messy, configure):
    configure({"spark.sql.ui.explainMode": "simple"})
    with recorded_plans(spark) as plans:
        preview_tables(spark, messy).collect()
    assert not any(
        re.search("order_id|Python|Cartesian|NestedLoop", plan)
        for plan in plans
        if "rangepart" in plan
    )
    assert any(
        "TakeOrderedAndProject" in plan and "order_item_id" in plan for plan in plans
    )


@pytest.mark.usefixtures("distributed")
@pytest.mark.parametrize(
    "job", [stream_fact_payment, stream_daily_sales, stream_review_scores]
)
def test_micro_batch_join_does_not_shuffle_static_side(spark, messy, configure, job):
    """Spark disables a bucketed scan whenever a shuffle would follow it."""
    configure(
        {"spark.sql.ui.explainMode": "simple", "spark.sql.shuffle.partitions": "2"}
    )
    with recorded_plans(spark) as plans:
        job(spark, messy)
    bucketed_flags = re.findall(r"Bucketed: (\w+)", "".join(plans))
    assert len(bucketed_flags) >= 2 and set(bucketed_flags) == {"true"}


def test_fact_review_prunes_comment_columns(spark, messy, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(draft_star(spark, messy)["fact_review"])
    assert "IsNotNull(review_creation_date)" in plan
    assert "review_comment" not in plan


@pytest.mark.usefixtures("distributed")
def test_asof_join_does_not_shuffle_orders(spark, messy):
    assert "hashpartitioning" not in final_plan(order_rate_asof(spark, messy))


def test_top_n_limit_is_applied_before_shuffle(spark, messy):
    plan = top_products(spark, messy)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*Partial", plan)
