"""Sales reports by period, category and seller. Items are included regardless of order status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    grouping,
    lag,
    lit,
    try_divide,
)

from starforge.functions.money import cents_to_decimal, total_cents
from starforge.operators.lookups import lookup
from starforge.operators.numbering import count_before
from starforge.operators.series import running_window, fill_missing_periods
from starforge.plans.star import open_star
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings


def monthly_revenue(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly revenue in BRL, PLN and constant prices, with real month-over-month and year-over-year growth."""
    star = open_star(spark, source, settings)
    amount_cols = {
        "revenue_brl": "price_brl",
        "revenue_pln": "price_pln",
        "revenue_real": "price_brl_real",
        "freight_brl": "freight_value",
    }
    monthly_sales = (
        star.attach_month(star["fact_order_item"])
        .groupBy("month")
        .agg(
            count("*").alias("items"),
            count_distinct("order_id").alias("orders"),
            *(total_cents(column).alias(name) for name, column in amount_cols.items()),
        )
    )
    growth_exprs = {
        name: try_divide(
            "revenue_real",
            lag("revenue_real", lag_months).over(Window.orderBy("month")),
        )
        for name, lag_months in (("vs_prior_month", 1), ("vs_prior_year", 12))
    }
    series = fill_missing_periods(monthly_sales, "month", "1 MONTH").withColumns(
        growth_exprs
    )
    return series.withColumns({name: cents_to_decimal(name) for name in amount_cols})


def category_season_cube(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a sales cube by English category, year and season. `level` is a bitmask of the rolled-up columns.

    All items of an order share a purchase date, so distinct order counts are additive across years and seasons.
    The fact table therefore needs two grouping sets, with and without the category, instead of eight.
    """
    star = open_star(spark, source, settings)
    items = star.attach(star["fact_order_item"], "dim_product", "category_en")
    items = star.attach(items, "dim_date", "year", "season")
    order_keys = ["order_id", "year", "season"]
    order_totals = items.groupingSets(
        [[*order_keys, "category_en"], order_keys], *order_keys, "category_en"
    ).agg(
        grouping("category_en").alias("any_category"),
        count("*").alias("items"),
        total_cents("price_pln").alias("revenue_pln"),
        total_cents("price_brl_real").alias("revenue_real"),
    )
    category_keys = ["any_category", "category_en"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("items", "orders", "revenue_pln", "revenue_real")
    ]
    season_totals = (
        order_totals.withColumn("orders", lit(1))
        .groupBy(*category_keys, "year", "season")
        .agg(*sum_exprs)
    )
    grouping_sets = [
        [*category_keys, *period_keys]
        for period_keys in (["year", "season"], ["year"], ["season"], [])
    ]
    level = expr(
        "int(4 * any_category + 2 * grouping(year) + grouping(season)) AS level"
    )
    return (
        season_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level, *sum_exprs)
        .select(
            *("level", "category_en", "year", "season", "items", "orders"),
            *(
                cents_to_decimal(name).alias(name)
                for name in ("revenue_pln", "revenue_real")
            ),
        )
    )


def seller_scorecard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each seller's revenue, revenue rank, late delivery rate and mean review score.

    A review counts once for each seller in its order, regardless of how many items that seller supplied.
    """
    star = open_star(spark, source, settings)
    seller_orders = (
        star.attach(star.nominal_items(), "dim_seller", "seller_id")
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("items"),
            total_cents("price_pln").alias("revenue"),
            F.sum("is_late").alias("late"),
            count("delay_days").alias("timed"),
        )
    )
    order_reviews = (
        star["fact_review"]
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("score").alias("points"),
            count("score").alias("scored"),
        )
    )
    sellers = materialize(
        lookup(seller_orders, order_reviews, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            expr("sum(items) AS items"),
            expr("count(*) AS orders"),
            expr("sum(revenue) AS revenue"),
            expr("try_divide(sum(late), sum(timed)) AS late_share"),
            expr("coalesce(sum(reviews), 0) AS reviews"),
            expr("try_divide(sum(points), sum(scored)) AS mean_score"),
        )
    )
    return lookup(
        sellers, count_before(sellers, "revenue", "ahead", descending=True), "revenue"
    ).select(
        *("seller_id", "items", "orders"),
        cents_to_decimal("revenue").alias("revenue_pln"),
        expr("ahead + 1 AS revenue_rank"),
        *("late_share", "reviews", "mean_score"),
    )


def seller_weekly_sales(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a gap-filled weekly sales series per seller, with rolling four-week and running totals."""
    star = open_star(spark, source, settings)
    items = star.attach(star.nominal_items(), "dim_date", "trunc(date, 'week') AS week")
    sales_by_version = items.groupBy("seller_sk", "week").agg(
        count("*").alias("items"), total_cents("price_pln").alias("revenue")
    )
    weekly_sales = (
        star.attach(sales_by_version, "dim_seller", "seller_id")
        .groupBy("seller_id", "week")
        .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    )
    cumulative_window = running_window("week", ["seller_id"])
    return fill_missing_periods(weekly_sales, "week", "7 DAY", ["seller_id"]).select(
        *("seller_id", "week", "items"),
        cents_to_decimal("revenue").alias("revenue_pln"),
        cents_to_decimal(
            F.sum("revenue").over(cumulative_window.rowsBetween(-3, 0))
        ).alias("four_week_pln"),
        cents_to_decimal(F.sum("revenue").over(cumulative_window)).alias("running_pln"),
    )
