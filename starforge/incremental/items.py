"""Incrementally load new order lines into the order item fact table."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starforge.functions.money import convert
from starforge.incremental.deliveries import (
    assign_next_keys,
    align_schema,
    split_by_fractions,
    merge_with_retries,
    filter_new_rows,
)
from starforge.plans.facts import (
    ORDER_LINE,
    fill_missing_uplift,
    match_items,
    build_priced_lines,
)
from starforge.plans.star import BuiltStar
from starforge.schema import DIMENSIONS
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import ROW_NO
from starforge.warehouse.tables import update_dimensions, working_store

ITEM_FACT_TABLE = "fact_order_item"
# Key in `change.marks` for the row number and uplift of the last matched row that had a price index.
_CPI_FALLBACK_TABLE = "item_index_lender"


def fact_order_item_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load order lines in three deliveries, carrying over the surrogate key sequence and the fallback price index.

    The dimension tables are updated first. Unmatched lines are retried on the next run.
    """
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    star = update_dimensions(store, extracts, settings, *DIMENSIONS)
    merge = partial(append_items, star=star, headers=materialize(star.item_headers()))
    deliveries = split_by_fractions(
        extracts.continuing("raw_order_items"), [Fraction(1, 6), Fraction(1, 2)]
    )
    return merge_with_retries(store, ITEM_FACT_TABLE, deliveries, merge).select(
        *star.specs[ITEM_FACT_TABLE].columns, "delivery"
    )


def append_items(
    change: Change, items: DataFrame, delivery: int, star: BuiltStar, headers: DataFrame
) -> DataFrame:
    """Append a delivery's new order lines with the next surrogate keys and return the unmatched rows."""
    store = change.store
    spec = star.specs[ITEM_FACT_TABLE]
    matched_df = materialize(
        match_items(items, headers, star.tables("dim_seller", "dim_product"))
    )
    first_uplift, last_indexed_row = matched_df.selectExpr(
        f"min_by(first_uplift, {ROW_NO}) FILTER (WHERE first_uplift IS NOT NULL)",
        f"max(struct({ROW_NO}, last_uplift)) FILTER (WHERE last_uplift IS NOT NULL)",
    ).first()
    cpi_fallback = (
        change.marks.get(_CPI_FALLBACK_TABLE)
        if ITEM_FACT_TABLE in change.marks
        else None
    )
    if cpi_fallback is None and first_uplift is not None and ITEM_FACT_TABLE in store:
        backfill_df = store.read(ITEM_FACT_TABLE).filter("price_brl_real IS NULL")
        real_price = convert(col("price_brl"), lit(first_uplift))
        change.upsert(
            ITEM_FACT_TABLE,
            backfill_df.withColumn("price_brl_real", real_price),
            [spec.key],
        )

    fallback_uplift = lit(cpi_fallback[1] if cpi_fallback else first_uplift).cast(
        "double"
    )
    lines_df = build_priced_lines(
        fill_missing_uplift(matched_df.withColumn("first_uplift", fallback_uplift))
    )
    keyed_df = assign_next_keys(
        store,
        ITEM_FACT_TABLE,
        filter_new_rows(store, ITEM_FACT_TABLE, lines_df, ORDER_LINE),
        spec.key,
        [ROW_NO],
        "bigint",
    )
    change.append(
        ITEM_FACT_TABLE,
        align_schema(
            change,
            ITEM_FACT_TABLE,
            keyed_df.select(*spec.columns, lit(delivery).alias("delivery")),
        ),
    )
    change.marks[_CPI_FALLBACK_TABLE] = max(
        (
            list(candidate)
            for candidate in (cpi_fallback, last_indexed_row)
            if candidate
        ),
        default=None,
    )
    return items.join(matched_df, ROW_NO, "left_anti")
