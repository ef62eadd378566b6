"""Logical plans for the three fact tables.

An ID can have several rows in the orders and in a dimension, so a plain star join would fan out each
detail row, only for most of the duplicates to be discarded. Instead, the order side is pre-aggregated to
the values the retained row needs, making each lookup many-to-one. Only payments keep the fan-out,
because each resulting row belongs in that fact table.

By default an aggregation and the following join shuffle separately, so hot keys get partial aggregation and skew
splitting. If `is_skew_free` finds no hot keys, `skew_free` lets them share one shuffle. The result is the same.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, max_by, min_by, when

from starforge.functions.calendar import elapsed_hours
from starforge.functions.delivery import delivery_measures
from starforge.functions.money import convert, round_two_places, uplift
from starforge.operators.dedup import dedup_for_join, dedup_rows, is_first, keep_first
from starforge.operators.filling import add_last_before
from starforge.operators.lookups import (
    has_hot_key,
    lookup,
    lookup_cpi,
    lookup_date_key,
    lookup_first_key,
    lookup_key,
    lookup_location,
    lookup_rate,
)
from starforge.plans.keys import BIGINT_KEYS, KeyStrategy
from starforge.schema import table_specs
from starforge.session import materialize
from starforge.settings import Settings
from starforge.sources.layouts import PURCHASED, ROW_NO

Dimensions = Mapping[str, DataFrame]

ORDER_LINE = ["order_id", "order_item_id"]
PAYMENT_COLUMNS = table_specs()["fact_payment"].columns[1:]
PAYMENT_ORDER = [ROW_NO, "order_row_no", "customer_sk"]
# These columns are determined by `fx_sk`, so they and the converted amounts are added after the last shuffle.
_RATE_DAY_COLUMNS = ("time_sk", "rate")


def is_skew_free(details: DataFrame, orders: DataFrame, dims: Dimensions) -> bool:
    """Return whether the detail rows, orders and customer dimension are free of hot order and customer IDs."""
    order_ids = (df.select("order_id") for df in (details, orders))
    return not has_hot_key(
        *order_ids, *(df.select("customer_id") for df in (orders, dims["dim_customer"]))
    )


def fact_order_item(
    items: DataFrame,
    headers: DataFrame,
    dims: Dimensions,
    settings: Settings,
    keying: KeyStrategy = BIGINT_KEYS,
    skew_free: bool = False,
) -> DataFrame:
    """Build the item fact: one row per order line that matches an order in `item_headers`, a product and a seller.

    Deduplication keeps the first matching row per line, so a duplicate with an unknown product does
    not displace a valid one.
    """
    df = _with_seller_and_product(items, dims)
    if skew_free:
        # A line's duplicates either all match an order or none do, so the first can be flagged before the join.
        df = (
            df.dropna(subset="order_id")
            .repartition("order_id")
            .withColumn("first", is_first(ORDER_LINE, ROW_NO))
        )
    matched_df = lookup(
        df, headers.drop(*_RATE_DAY_COLUMNS), "order_id", even=skew_free
    )
    if settings.cpi_fill == "row_order":
        matched_df = fill_missing_uplift(materialize(matched_df))
    lines = (
        matched_df.filter("first").drop("first")
        if skew_free
        else keep_first(matched_df, ORDER_LINE, ROW_NO)
    )
    spec = table_specs()["fact_order_item"]
    keyed_df = keying(lines.drop("first_uplift", "last_uplift"), spec.key, [ROW_NO])
    return _with_real_price(_with_amounts(_with_rate_day(keyed_df, dims))).select(
        spec.columns
    )


def nominal_items(items: DataFrame, headers: DataFrame, dims: Dimensions) -> DataFrame:
    """Build the item fact without its surrogate key and `price_brl_real`, which both require a global ordering."""
    return _dedup_order_lines(match_items(items, headers, dims)).drop(ROW_NO, "rate")


def match_items(
    items: DataFrame, headers: DataFrame, dims: Dimensions, skew_free: bool = False
) -> DataFrame:
    """Inner-join items to their seller, product and order header, adding the surrogate keys."""
    return lookup(
        _with_seller_and_product(items, dims), headers, "order_id", even=skew_free
    )


def _with_seller_and_product(items: DataFrame, dims: Dimensions) -> DataFrame:
    df = lookup_first_key(items, dims["dim_seller"], ["seller_id"], "seller_sk")
    df = lookup_first_key(df, dims["dim_product"], ["product_id"], "product_sk")
    return df.drop("seller_id", "product_id")


def build_priced_lines(matched_df: DataFrame) -> DataFrame:
    """Keep the first match per order line and add its price in BRL, PLN and inflation-adjusted BRL."""
    return _with_real_price(_dedup_order_lines(matched_df))


def item_headers(
    orders: DataFrame,
    dims: Dimensions,
    cpi: DataFrame | None,
    settings: Settings,
    skew_free: bool = False,
) -> DataFrame:
    """Return the keys and delivery measures from each order's first row that matches every dimension.

    If `cpi` is given, also return that row's `uplift`, plus the first and last non-null uplift among the
    order's matching rows as `first_uplift` and `last_uplift`.
    """
    geocoded = lookup_location(dims["dim_customer"], dims["dim_location"])
    customers = keep_first(
        geocoded.select("customer_id", "customer_sk", "geo_sk"),
        ["customer_id"],
        "customer_sk",
    )
    measures = delivery_measures(settings.delivered_status)
    df = lookup_key(
        orders.withColumns(measures),
        dims["dim_order_status"],
        {"order_status": "status"},
        "status_sk",
    )
    df = _lookup_purchase_date_and_rate(
        lookup(df, customers, "customer_id", even=skew_free), dims
    )
    columns = [
        "customer_sk",
        "geo_sk",
        "status_sk",
        "time_sk",
        "fx_sk",
        "rate",
        *measures,
    ]
    agg_exprs = {name: min_by(name, ROW_NO) for name in columns}
    if cpi is not None:
        df = lookup_cpi(df, PURCHASED, cpi).withColumn(
            "uplift", uplift(col("cpi"), col("base"))
        )
        uplift_row_no = when(isnotnull("uplift"), col(ROW_NO))
        agg_exprs |= {
            "uplift": min_by("uplift", ROW_NO),
            "first_uplift": min_by("uplift", uplift_row_no),
            "last_uplift": max_by("uplift", uplift_row_no),
        }
    if not skew_free:
        return df.groupBy("order_id").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    # A window shuffles the rows as they are, whereas an aggregation would shuffle the row number with every column.
    window_exprs = (
        expr.over(Window.partitionBy("order_id")).alias(name)
        for name, expr in agg_exprs.items()
    )
    flagged_df = df.withColumn("first", is_first(["order_id"], ROW_NO))
    return (
        flagged_df.select("order_id", *window_exprs, "first")
        .filter("first")
        .drop("first")
    )


def fill_missing_uplift(matched_df: DataFrame) -> DataFrame:
    """Forward-fill `uplift` in extract order for months with no CPI, backfilling leading nulls with the first value.

    Lines later dropped as duplicates also supply fill values. Only rows that need filling are shuffled in
    full; the rest contribute just their row number and uplift. `matched_df` is read several times.
    """
    items = matched_df.drop("first_uplift", "last_uplift")
    if items.filter("uplift IS NULL").isEmpty():
        return items
    payload_expr = f"IF(uplift IS NULL, struct({', '.join(items.drop('uplift').columns)}), NULL) AS borrower"
    fill_input = matched_df.selectExpr(
        ROW_NO, "first_uplift", "last_uplift", payload_expr
    )
    forward_filled = add_last_before(
        fill_input, "last_uplift", "uplift", ROW_NO, otherwise="first_uplift"
    )
    imputed_items = forward_filled.filter("borrower IS NOT NULL").select(
        "borrower.*", "uplift"
    )
    return items.filter("uplift IS NOT NULL").unionByName(imputed_items)


def _dedup_order_lines(matched_df: DataFrame) -> DataFrame:
    return _with_amounts(keep_first(matched_df, ORDER_LINE, ROW_NO))


def _with_real_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price_brl_real", convert(col("price_brl"), col("uplift")))


def _with_amounts(lines: DataFrame) -> DataFrame:
    price = col("price")
    amounts = {
        "price_brl": round_two_places(price),
        "price_pln": convert(price, col("rate")),
        "freight_value": round_two_places(col("freight_value")),
    }
    return lines.withColumns(amounts).drop("price")


def fact_payment(
    payments: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    keying: KeyStrategy = BIGINT_KEYS,
    skew_free: bool = False,
) -> DataFrame:
    """Build the payment fact: one row per distinct payment and distinct customer row and purchase date of its order.

    Identical payments for an order are deduplicated, and a customer with two addresses yields two rows per payment.
    """
    headers = payment_headers(orders, dims, skew_free).drop(*_RATE_DAY_COLUMNS)
    df = _dedup_skew_aware(
        normalize_payments(payments), ROW_NO, "order_id", skew_free
    ).join(headers, "order_id")
    spec = table_specs()["fact_payment"]
    return _with_value_pln(
        _with_rate_day(keying(df, spec.key, PAYMENT_ORDER), dims)
    ).select(spec.columns)


def normalize_payments(payments: DataFrame) -> DataFrame:
    """Rename and round payment columns to match the fact schema. Deduplication compares these normalized values."""
    value = round_two_places(col("payment_value")).alias("value_brl")
    return payments.select(
        "order_id",
        "payment_type",
        value,
        F.expr("payment_installments AS installments"),
        ROW_NO,
    )


def payment_headers(
    orders: DataFrame, dims: Dimensions, skew_free: bool = False
) -> DataFrame:
    """Return each order's distinct customer rows and purchase dates, with the lowest `order_row_no` for each."""
    order_dates = orders.selectExpr(
        "order_id",
        "customer_id",
        f"date({PURCHASED}) AS {PURCHASED}",
        f"{ROW_NO} AS order_row_no",
    )
    deduped_df = _dedup_skew_aware(
        order_dates, "order_row_no", "customer_id", skew_free
    )
    df = lookup_key(deduped_df, dims["dim_customer"], "customer_id", "customer_sk")
    return _lookup_purchase_date_and_rate(df, dims).drop("customer_id", PURCHASED)


def match_payments(distinct_payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Build payment fact rows without a surrogate key. Both inputs are distinct, so the join adds no duplicates."""
    return _with_value_pln(distinct_payments.join(headers, "order_id"))


def _with_value_pln(payments: DataFrame) -> DataFrame:
    return payments.withColumn(
        "value_pln", convert(col("value_brl"), col("rate"))
    ).drop("rate")


def fact_review(
    reviews: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    keying: KeyStrategy = BIGINT_KEYS,
    skew_free: bool = False,
) -> DataFrame:
    """Build the review fact: one row per review ID, dated by the review's creation date.

    `order_review_count` counts every combination of review, order and customer rows before review IDs are
    deduplicated. It is computed by multiplying counts, so the combinations are never materialized.
    """
    customers = (
        dims["dim_customer"]
        .groupBy("customer_id")
        .agg(F.min("customer_sk").alias("customer_sk"), count("*").alias("addresses"))
    )
    headers = (
        lookup(orders, customers, "customer_id", even=skew_free)
        .groupBy("order_id")
        .agg(
            min_by("customer_sk", ROW_NO).alias("customer_sk"),
            F.sum("addresses").alias("combinations"),
        )
    )
    hours = elapsed_hours(col("review_answer_timestamp"), col("review_creation_date"))
    dated_df = lookup_date_key(
        reviews, "review_creation_date", dims["dim_date"]
    ).select(
        ROW_NO,
        "review_id",
        "order_id",
        "time_sk",
        F.expr("review_score AS score"),
        hours.alias("response_hours"),
    )
    review_count = count("review_id")
    order_review_count = F.expr("reviews * combinations AS order_review_count")
    if skew_free:
        counts = dated_df.dropna(subset="order_id").withColumn(
            "reviews", review_count.over(Window.partitionBy("order_id"))
        )
        df = counts.join(headers, "order_id").select("*", order_review_count)
        # Spark applies the row number filter in each task before the shuffle, so a hot review ID is safe here.
        row_number = F.row_number().over(
            Window.partitionBy("review_id").orderBy(ROW_NO)
        )
        deduped_df = df.withColumn("place", row_number).filter("place = 1")
    else:
        counts = headers.join(
            dated_df.groupBy("order_id").agg(review_count.alias("reviews")),
            "order_id",
            "left",
        )
        df = lookup(
            dated_df,
            counts.select("order_id", "customer_sk", order_review_count),
            "order_id",
        )
        deduped_df = keep_first(df, ["review_id"], ROW_NO)
    key, *columns = table_specs()["fact_review"].columns
    return keying(deduped_df.select(*columns, ROW_NO), key, [ROW_NO]).drop(ROW_NO)


def _lookup_purchase_date_and_rate(orders: DataFrame, dims: Dimensions) -> DataFrame:
    return lookup_rate(
        lookup_date_key(orders, PURCHASED, dims["dim_date"]), PURCHASED, dims["dim_fx"]
    )


def _with_rate_day(df: DataFrame, dims: Dimensions) -> DataFrame:
    rates = lookup_date_key(dims["dim_fx"], "date", dims["dim_date"]).select(
        "fx_sk", *_RATE_DAY_COLUMNS
    )
    return df.join(broadcast(rates), "fx_sk")


def _dedup_skew_aware(
    df: DataFrame, order_col: str, join_key: str, skew_free: bool
) -> DataFrame:
    return (
        dedup_for_join(df, order_col, join_key)
        if skew_free
        else dedup_rows(df, order_col)
    )
