"""Product reports: sales rankings, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    when,
)

from starforge.functions.calendar import month_start
from starforge.functions.money import cents_to_decimal, total, total_cents
from starforge.operators.baskets import find_frequent_pairs
from starforge.operators.dedup import keep_first
from starforge.operators.lookups import lookup
from starforge.operators.numbering import add_running_totals
from starforge.operators.series import cumulative_product, date_bounds, date_spine
from starforge.plans.facts import ORDER_LINE
from starforge.plans.star import open_star
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, ROW_NO

# A product is in class A or B if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def top_products(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products per quarter and category by inflation-adjusted revenue."""
    star = open_star(spark, source, settings)
    items = star.attach(
        star["fact_order_item"], "dim_product", "product_id", "category"
    )
    group_cols = ["year", "quarter", "category"]
    product_sales = (
        star.attach(items, "dim_date", "year", "quarter")
        .groupBy(*group_cols, "product_id")
        .agg(count("*").alias("items"), total("price_brl_real").alias("revenue_real"))
    )
    # Spark also applies the limit before the shuffle, so each task shuffles few rows even for a large category.
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("revenue_real"), "product_id")
    )
    ranked = product_sales.select(
        *group_cols, rank.alias("place"), "product_id", "items", "revenue_real"
    )
    return ranked.filter(col("place") <= top_n)


def product_abc(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share."""
    star = open_star(spark, source, settings)
    revenue_by_version = (
        star.nominal_items()
        .groupBy("product_sk")
        .agg(total_cents("price_pln").alias("revenue"))
    )
    by_product = star.attach(revenue_by_version, "dim_product", "product_id").groupBy(
        "product_id"
    )
    products = materialize(
        by_product.agg(F.sum("revenue").alias("revenue")).filter("revenue > 0")
    )
    ranked = add_running_totals(
        products,
        {"place": lit(1), "running": col("revenue")},
        [desc("revenue"), "product_id"],
    )
    preceding_revenue_x100 = cents_to_decimal(expr("running - revenue")) * 100
    total_revenue = products.agg(cents_to_decimal(F.sum("revenue"))).scalar()
    abc_class = (
        when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        cents_to_decimal("revenue").alias("revenue_pln"),
        "place",
        cents_to_decimal("running").alias("running_pln"),
        abc_class.alias("abc_class"),
    )


def product_price_series(spark: SparkSession, source: str) -> DataFrame:
    """Build a monthly price series per product, forward-filling gaps and back-filling before the first sale."""
    extracts = Extracts(spark, source).open("raw_order_items", "raw_orders")
    order_lines = keep_first(
        extracts.read("raw_order_items", ROW_NO, *ORDER_LINE, "product_id", "price"),
        ORDER_LINE,
        ROW_NO,
    )
    orders = extracts.first_rows("raw_orders", "order_id", PURCHASED)
    order_months = orders.select(
        "order_id", month_start(PURCHASED).alias("price_month")
    ).dropna()
    sales = lookup(
        order_lines.filter("product_id IS NOT NULL AND price > 0"),
        order_months,
        "order_id",
    )
    monthly_prices = materialize(
        sales.groupBy("product_id", "price_month").agg(
            count("*").alias("units"), avg("price").alias("price")
        )
    )
    min_month, max_month = (
        lit(month).cast("date")
        for month in date_bounds((monthly_prices, "price_month")).first()
    )
    product_window = Window.partitionBy("product_id").orderBy("price_month")
    fill_bounds = {
        "first": when(row_number().over(product_window) == 1, min_month).otherwise(
            col("price_month")
        ),
        "last": coalesce(
            add_months(lead("price_month").over(product_window), -1), max_month
        ),
    }
    return date_spine(
        monthly_prices.withColumns(fill_bounds), "month", "1 MONTH"
    ).selectExpr(
        "product_id",
        "month",
        "IF(month = price_month, units, 0) AS units",
        "price",
        "price_month",
    )


def category_price_index(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a chain-linked price index per category from products sold in two consecutive months."""
    star = open_star(spark, source, settings)
    items = star.attach(
        star.nominal_items().filter("price_brl > 0"),
        "dim_product",
        "product_id",
        "category",
    )
    monthly_prices = (
        star.attach_month(items.filter("category IS NOT NULL"))
        .groupBy("category", "product_id", "month")
        .agg(avg("price_brl").alias("price"))
    )
    product_window = Window.partitionBy("category", "product_id").orderBy("month")
    prior_month_price = when(
        lag("month").over(product_window) == add_months("month", -1),
        lag("price").over(product_window),
    )
    price_ratios = (
        monthly_prices.withColumn("prior", prior_month_price)
        .groupBy("category", "month")
        .agg(
            count("prior").alias("matched_products"),
            expr("sum(price) FILTER (WHERE prior IS NOT NULL) / sum(prior) AS link"),
        )
    )
    return price_ratios.withColumn(
        "price_index", cumulative_product("link", "month", ["category"])
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    order_lines = (
        Extracts(spark, source)
        .read("raw_order_items", "order_id", "product_id")
        .dropna()
    )
    basket_items = materialize(order_lines.toDF("basket", "item").distinct())
    num_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift = col("together") * num_baskets / expr("double(orders_a) * orders_b")
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "together", "orders_a", "orders_b"
    )
    return pairs.withColumn("lift", lift)


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 price per category, using sketches to avoid a sort."""
    extracts = Extracts(spark, source).open("raw_order_items", "raw_products")
    prices = extracts.read("raw_order_items", "product_id", "price").filter(
        "price IS NOT NULL"
    )
    categories = extracts.first_rows(
        "raw_products", "product_id", "product_category_name"
    )
    items = lookup(prices, categories, "product_id", "left")
    quantiles = items.groupBy(expr("product_category_name AS category")).agg(
        count("*").alias("items"),
        percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return quantiles.selectExpr(
        "category", "items", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )
