"""Payment reports: totals, payment type mix and exchange rate effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from starforge.functions.calendar import day_of
from starforge.functions.money import convert, cents_to_decimal, total, total_cents
from starforge.operators.lookups import lookup
from starforge.operators.series import date_spine
from starforge.plans.prices import select_daily_rates
from starforge.plans.star import open_star
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, ROW_NO
from starforge.sources.rates import parse_fx_payloads


def payments_by_quarter(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate payments in BRL and PLN by purchase quarter and payment type."""
    star = open_star(spark, source, settings)
    payments = star.attach(star["fact_payment"], "dim_date", "year", "quarter")
    return payments.groupBy("year", "quarter", "payment_type").agg(
        count("*").alias("payments"),
        count_distinct("order_id").alias("orders"),
        total("value_brl").alias("total_brl"),
        total("value_pln").alias("total_pln"),
    )


def installment_mix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the payment type mix and installment usage per customer state and year."""
    star = open_star(spark, source, settings)
    payments = star.attach(
        star.attach(star["fact_payment"], "dim_customer", "state"), "dim_date", "year"
    )
    stats_by_type = materialize(
        payments.groupBy(struct("year", "state").alias("market"), "payment_type").agg(
            expr("count(*) AS payments"),
            expr("count_if(installments > 1) AS in_installments"),
            expr(
                "avg(installments) FILTER (WHERE installments BETWEEN 1 AND 127) AS mean_installments"
            ),
            total_cents("value_pln").alias("paid"),
        )
    )
    return lookup(
        stats_by_type,
        stats_by_type.groupBy("market").agg(F.sum("paid").alias("market_paid")),
        "market",
    ).select(
        *(
            "market.*",
            "payment_type",
            "payments",
            "in_installments",
            "mean_installments",
        ),
        cents_to_decimal("paid").alias("total_pln"),
        try_divide("paid", "market_paid").alias("value_share"),
    )


def constant_currency_payments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly PLN payments per state with their value at the latest exchange rate in the date range."""
    star = open_star(spark, source, settings)
    payments = star.attach_month(
        star.attach(star["fact_payment"], "dim_customer", "state")
    )
    latest_rate = lit(star["dim_fx"].agg(max_by("rate", "date")).first()[0]).cast(
        "double"
    )
    actual_cents = total_cents("value_pln")
    constant_cents = total_cents(convert(col("value_brl"), latest_rate))
    return payments.groupBy("month", "state").agg(
        total("value_brl").alias("total_brl"),
        cents_to_decimal(actual_cents).alias("total_pln"),
        cents_to_decimal(constant_cents).alias("constant_pln"),
        cents_to_decimal(actual_cents - constant_cents).alias("rate_effect_pln"),
    )


def order_rate_asof(spark: SparkSession, source: str) -> DataFrame:
    """Join each order row to the rate as of its purchase date (or else the earliest rate), with the quote's age.

    Each quote is forward-filled until the next one, which turns the as-of join into an equi-join with a
    table of one row per day. That table is broadcast, so the orders are not shuffled.
    """
    extracts = Extracts(spark, source).open("raw_orders", "fx_payloads")
    quotes = materialize(
        select_daily_rates(
            parse_fx_payloads(extracts["fx_payloads"])
        ).withColumnRenamed("date", "first")
    )
    valid_to = coalesce(lead("first").over(Window.orderBy("first")) - 1, "first")
    daily_rates = date_spine(quotes.withColumn("last", valid_to)).withColumnRenamed(
        "first", "quote_date"
    )

    min_date, max_date = (
        lit(day).cast("date")
        for day in quotes.agg(F.min("first"), F.max("first")).first()
    )
    purchase_date = day_of(PURCHASED)
    clamped_date = (
        when(purchase_date < min_date, min_date)
        .when(purchase_date > max_date, max_date)
        .otherwise(purchase_date)
    )
    orders = extracts.read("raw_orders", ROW_NO, "order_id", PURCHASED).withColumn(
        "date", clamped_date
    )
    return orders.join(broadcast(daily_rates), "date", "left").select(
        ROW_NO,
        "order_id",
        "quote_date",
        "rate",
        datediff(purchase_date, "quote_date").alias("age_days"),
    )
