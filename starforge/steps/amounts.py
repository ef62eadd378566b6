"""Rounding, currency conversion and inflation adjustment steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starforge.functions.calendar import month_start
from starforge.functions.money import convert, round_two_places, uplift
from starforge.operators.lookups import lookup, lookup_cpi, lookup_rate
from starforge.plans.prices import build_cpi_index
from starforge.plans.star import draft_star
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, ROW_NO


def _with_purchase_time(extracts: Extracts, extract_name: str) -> DataFrame:
    """Add the purchase timestamp from each order's first row to an extract; null for unmatched orders."""
    orders = extracts.first_rows("raw_orders", "order_id", PURCHASED).drop(ROW_NO)
    return lookup(extracts[extract_name], orders, "order_id", "left")


def round_half_even(spark: SparkSession, source: str) -> DataFrame:
    """Round each item's price and freight to cents using half-even rounding."""
    amounts = (
        round_two_places(col(name)).alias(name) for name in ("price", "freight_value")
    )
    return Extracts(spark, source)["raw_order_items"].select(ROW_NO, *amounts)


def convert_currency(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert payments to PLN, dropping those without an exchange rate."""
    star = draft_star(spark, source, settings)
    payments = lookup_rate(
        _with_purchase_time(star.extracts, "raw_payments"), PURCHASED, star["dim_fx"]
    )
    return payments.select(
        ROW_NO, "rate", convert(col("payment_value"), col("rate")).alias("value_pln")
    )


def percent_to_factor(spark: SparkSession, source: str) -> DataFrame:
    """Return the inflation factor for each order row's purchase month, or null if it is unknown."""
    extracts = Extracts(spark, source)
    orders = extracts["raw_orders"].withColumn("month", month_start(PURCHASED))
    return orders.join(
        broadcast(build_cpi_index(extracts["inflation"])), "month", "left"
    ).select(ROW_NO, "month", "factor")


def adjust_for_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Adjust item prices to the latest month's price level; null if the order is unknown or its month has no CPI."""
    extracts = Extracts(spark, source)
    items = lookup_cpi(
        _with_purchase_time(extracts, "raw_order_items"),
        PURCHASED,
        build_cpi_index(extracts["inflation"]),
    )
    real_price = convert(col("price"), uplift(col("cpi"), col("base")))
    return items.select(ROW_NO, real_price.alias("price_brl_real"))
