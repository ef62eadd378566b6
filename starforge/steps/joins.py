"""Star schema joins and lookups as individual steps."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import lookups
from starforge.plans.dimensions import translate_category
from starforge.plans.prices import build_cpi_index
from starforge.plans.star import build_star
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, ROW_NO


def join_order_header(spark: SparkSession, source: str) -> DataFrame:
    """Join each payment to every distinct customer and purchase time of its order, dropping orphan payments."""
    extracts = Extracts(spark, source)
    headers = extracts.read(
        "raw_orders", "order_id", "customer_id", PURCHASED
    ).distinct()
    return lookups.lookup(
        extracts.read("raw_payments", "order_id", ROW_NO), headers, "order_id"
    )


def lookup_dimension_key(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each order row's customer surrogate keys, returning one row per customer address."""
    star = build_star(spark, source, settings)
    orders = star.extracts.read("raw_orders", "customer_id", ROW_NO)
    return lookups.lookup_key(
        orders, star["dim_customer"], "customer_id", "customer_sk"
    )


def lookup_renamed_key(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each order row's status surrogate key."""
    star = build_star(spark, source, settings)
    orders = star.extracts.read("raw_orders", "order_status", ROW_NO)
    return lookups.lookup_key(
        orders, star["dim_order_status"], {"order_status": "status"}, "status_sk"
    )


def lookup_first_location(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the first exactly matching location for each customer row, dropping unmatched rows."""
    customers, locations = (
        build_star(spark, source, settings)
        .tables("dim_customer", "dim_location")
        .values()
    )
    return lookups.lookup_location(customers, locations).select("customer_sk", "geo_sk")


def lookup_date_key(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the date key for each review row's creation date, dropping undated rows."""
    star = build_star(spark, source, settings)
    reviews = lookups.lookup_date_key(
        star.extracts["raw_reviews"], "review_creation_date", star["dim_date"]
    )
    return reviews.select(ROW_NO, "time_sk")


def lookup_daily_rate(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the purchase-date exchange rate for each order row within the FX date range."""
    star = build_star(spark, source, settings)
    return lookups.lookup_rate(
        star.extracts["raw_orders"], PURCHASED, star["dim_fx"]
    ).select(ROW_NO, "fx_sk", "rate")


def lookup_monthly_index(spark: SparkSession, source: str) -> DataFrame:
    """Look up the CPI for each order row's purchase month, where available."""
    extracts = Extracts(spark, source)
    return lookups.lookup_cpi(
        extracts["raw_orders"], PURCHASED, build_cpi_index(extracts["inflation"])
    ).select(ROW_NO, "cpi")


def join_translation(spark: SparkSession, source: str) -> DataFrame:
    """Add the English category name to each product row, where available."""
    extracts = Extracts(spark, source)
    products = extracts["raw_products"].selectExpr(
        "product_category_name AS category", ROW_NO
    )
    return translate_category(products, extracts["category_translation"])
