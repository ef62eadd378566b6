"""Measure the rows and monetary amounts affected by data quality issues, to help prioritize repairs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    when,
)

from starforge.functions.money import (
    cents,
    convert,
    cents_to_decimal,
    total,
    total_cents,
    uplift,
)
from starforge.operators.columns import union_by_name
from starforge.operators.lookups import lookup_cpi
from starforge.operators.series import filled_value
from starforge.parallel import run_concurrently
from starforge.plans.prices import build_cpi_index, fill_cpi_gaps, select_daily_rates
from starforge.plans.star import build_star, draft_star
from starforge.quality.constraints import (
    StarValidator,
    dimension_violations,
    first_violation_sql,
)
from starforge.schema import DIMENSIONS, FACTS, TableSpec
from starforge.settings import DEFAULTS, Settings
from starforge.sources.rates import parse_fx_payloads


def repair_priorities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each rejected dimension row with its violation and the counts and PLN totals of fact rows referencing it.

    `released_alone` counts the fact rows with no other violation, which would load after this repair alone.
    """
    star = build_star(spark, source, settings)
    facts = run_concurrently(spark, StarValidator(star).flagged_fact, FACTS)
    is_item, is_payment, is_review = (col("fact") == fact for fact in FACTS)
    impact_by_key = (
        union_by_name(
            _rejected_references(facts[name], star.specs[name]) for name in FACTS
        )
        .groupBy("dimension", "sk")
        .agg(
            count_if(is_item).alias("items"),
            count_if(is_payment).alias("payments"),
            count_if(is_review).alias("reviews"),
            total(when(is_item, col("amount"))).alias("revenue_pln"),
            total(when(is_payment, col("amount"))).alias("paid_pln"),
            count_if("only_fault").alias("released_alone"),
        )
    )
    rejected = dimension_violations(star.tables(*DIMENSIONS), star.specs).filter(
        "reason IS NOT NULL"
    )
    return rejected.join(impact_by_key, ["dimension", "sk"], "left").fillna(0)


def _rejected_references(flagged_fact: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row for each reference from a fact row to a rejected dimension row."""
    foreign_keys = spec.foreign_keys
    rejected_count_sql = " + ".join(f"{key} % 2" for key in foreign_keys.values())
    references = flagged_fact.selectExpr(
        f"'{spec.name}' AS fact",
        f"double({spec.amount or 'NULL'}) AS amount",
        f"{rejected_count_sql} = 1 AND {first_violation_sql(spec, {})} IS NULL AS only_fault",
        f"stack({len(foreign_keys)}, {', '.join(f'{name!r}, {key}' for name, key in foreign_keys.items())}) AS (dimension, flagged)",
    )
    return references.filter("flagged % 2 = 1").withColumn("sk", expr("flagged DIV 2"))


def borrowed_index_effect(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare real prices under the two CPI fill strategies for each purchase month with no CPI.

    Filling by row order can take a distant month's CPI from a late row. Filling by month uses the nearest earlier month.
    """
    star = draft_star(spark, source, replace(settings, cpi_fill="row_order"))
    cpi = build_cpi_index(star.extracts["inflation"])
    months_with_cpi = broadcast(cpi.filter("cpi IS NOT NULL").select("month"))
    items_missing_cpi = star.attach_month(star["fact_order_item"]).join(
        months_with_cpi, "month", "left_anti"
    )
    items = lookup_cpi(
        items_missing_cpi,
        "month",
        fill_cpi_gaps(cpi, settings.rate_start, settings.rate_end),
    )
    real_price_by_month = convert(col("price_brl"), uplift(col("cpi"), col("base")))
    return items.groupBy("month").agg(
        count("*").alias("items"),
        count_if(cents("price_brl_real") != cents(real_price_by_month)).alias(
            "differing_items"
        ),
        total("price_brl_real").alias("real_by_row_order"),
        total(real_price_by_month).alias("real_by_month"),
        cents_to_decimal(
            total_cents("price_brl_real") - total_cents(real_price_by_month)
        ).alias("difference"),
    )


def stale_rate_exposure(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate payments by the age in days of their FX rate. A missing FX payload shows up as a long tail."""
    star = draft_star(spark, source, settings)
    payments = star["fact_payment"]
    quote_dates = select_daily_rates(
        parse_fx_payloads(star.extracts["fx_payloads"])
    ).selectExpr("date", "date AS quoted_on")
    age_days = datediff("date", filled_value("quoted_on", "date")).alias("age_days")
    rate_ages = (
        star["dim_fx"].join(quote_dates, "date", "left").select("fx_sk", age_days)
    )
    return (
        payments.join(broadcast(rate_ages), "fx_sk")
        .groupBy("age_days")
        .agg(
            count_distinct("fx_sk").alias("days"),
            count("*").alias("payments"),
            total("value_pln").alias("total_pln"),
        )
    )
