"""Account for every source row dropped by inner joins or deduplication when building the facts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, least, lit

from starforge.functions.money import round_two_places
from starforge.operators.columns import prepend_labels, union_by_name
from starforge.operators.dedup import keep_first
from starforge.operators.lookups import (
    lookup,
    lookup_date_key,
    lookup_first_key,
    lookup_location,
    lookup_rate,
)
from starforge.parallel import run_concurrently
from starforge.plans.facts import ORDER_LINE, Dimensions
from starforge.plans.star import draft_star
from starforge.schema import DIMENSIONS
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, ROW_NO

# Lookup steps, in order. A row's `progress` is the index of the first step it fails.
LOOKUP_STEPS = (
    "no_order",
    "no_customer",
    "no_product",
    "no_seller",
    "no_status",
    "no_location",
    "no_date",
    "no_rate",
)
_ALL_STEPS_PASSED = len(LOOKUP_STEPS)


@dataclass(frozen=True)
class _Trace:
    """An extract's rows with their lookup `progress`, deduplication key and amount expression."""

    rows: DataFrame
    identity: list[Column | str]
    amount: str


def fact_loss_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count and sum each fact's source rows by outcome, and write the dropped rows to `lost_<fact>`."""
    star = draft_star(spark, source, settings)
    store = TableStore(spark, target)
    dims = run_concurrently(spark, star.members, DIMENSIONS)
    orders = materialize(_order_progress(star.extracts["raw_orders"], dims))
    trace_builders = {
        "fact_order_item": _trace_items,
        "fact_payment": _trace_payments,
        "fact_review": _trace_reviews,
    }
    traces = run_concurrently(
        spark,
        lambda fact: trace_builders[fact](star.extracts, dims, orders),
        trace_builders,
    )
    retained = {fact: _retained_rows(trace) for fact, trace in traces.items()}
    store.save_all(
        {
            f"lost_{fact}": _dropped_rows(trace, retained[fact])
            for fact, trace in traces.items()
        }
    )

    def get_outcomes(fact: str) -> DataFrame:
        dropped = store.read(f"lost_{fact}").selectExpr(
            "outcome", f"{traces[fact].amount} AS amount"
        )
        return prepend_labels(
            dropped.unionByName(
                retained[fact].selectExpr("'kept' AS outcome", "amount")
            ),
            fact=fact,
        )

    aggregates = [count("*").alias("source_rows"), F.sum("amount").alias("amount")]
    return (
        union_by_name(map(get_outcomes, traces))
        .groupBy("fact", "outcome")
        .agg(*aggregates)
    )


def _first_failed_step(**step_columns: str) -> Column:
    """Return the index of the first lookup step whose column is null, or `_ALL_STEPS_PASSED` if there is none."""
    when_clauses = " ".join(
        f"WHEN {step_columns[step]} IS NULL THEN {LOOKUP_STEPS.index(step)}"
        for step in LOOKUP_STEPS
        if step in step_columns
    )
    return expr(f"CASE {when_clauses} ELSE {_ALL_STEPS_PASSED} END")


def _order_progress(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Return the maximum progress per `order_id` through each fact's order-level lookups."""
    customer_locations = lookup_location(
        dims["dim_customer"], dims["dim_location"], "left"
    )
    customers = customer_locations.groupBy("customer_id").agg(
        count("*").alias("addresses"), F.min("geo_sk").alias("geo_sk")
    )
    joined = lookup(orders, customers, "customer_id", "left")
    joined = lookup_rate(
        lookup_date_key(joined, PURCHASED, dims["dim_date"], "left"),
        PURCHASED,
        dims["dim_fx"],
        "left",
    )
    payment_steps = {
        "no_customer": "addresses",
        "no_date": "time_sk",
        "no_rate": "fx_sk",
    }
    return joined.groupBy("order_id").agg(
        F.max(
            _first_failed_step(
                **payment_steps, no_status="order_status", no_location="geo_sk"
            )
        ).alias("items"),
        F.max(_first_failed_step(**payment_steps)).alias("payments"),
        F.max(_first_failed_step(no_customer="addresses")).alias("reviews"),
    )


def _with_progress(
    details: DataFrame, orders: DataFrame, progress_column: str, **step_columns: str
) -> DataFrame:
    """Combine the order-level and row-level lookup results into `progress`, and drop the lookup columns."""
    joined = lookup(
        details, orders.select("order_id", progress_column), "order_id", "left"
    )
    progress = least(
        progress_column, _first_failed_step(no_order=progress_column, **step_columns)
    )
    return materialize(
        joined.select(*details.columns, progress.alias("progress")).drop(
            *step_columns.values()
        )
    )


def _trace_items(extracts: Extracts, dims: Dimensions, orders: DataFrame) -> _Trace:
    items = lookup_first_key(
        extracts["raw_order_items"],
        dims["dim_product"],
        ["product_id"],
        "product_sk",
        "left",
    )
    items = lookup_first_key(
        items, dims["dim_seller"], ["seller_id"], "seller_sk", "left"
    )
    items = items.select(
        *extracts["raw_order_items"].columns, "product_sk", "seller_sk"
    )
    items_with_progress = _with_progress(
        items, orders, "items", no_product="product_sk", no_seller="seller_sk"
    )
    return _Trace(items_with_progress, ORDER_LINE, "price")


def _trace_payments(extracts: Extracts, dims: Dimensions, orders: DataFrame) -> _Trace:
    value_brl = round_two_places(col("payment_value")).alias("value_brl")
    dedup_key = ["order_id", "payment_type", "payment_installments", value_brl]
    return _Trace(
        _with_progress(extracts["raw_payments"], orders, "payments"),
        dedup_key,
        "payment_value",
    )


def _trace_reviews(extracts: Extracts, dims: Dimensions, orders: DataFrame) -> _Trace:
    reviews = lookup_date_key(
        extracts["raw_reviews"], "review_creation_date", dims["dim_date"], "left"
    )
    return _Trace(
        _with_progress(reviews, orders, "reviews", no_date="time_sk"),
        ["review_id"],
        "double(NULL)",
    )


def _retained_rows(trace: _Trace) -> DataFrame:
    amount = expr(trace.amount).alias("amount")
    matched = trace.rows.filter(f"progress = {_ALL_STEPS_PASSED}").select(
        ROW_NO, amount, *trace.identity
    )
    return keep_first(matched, matched.columns[2:], ROW_NO)


def _dropped_rows(trace: _Trace, retained: DataFrame) -> DataFrame:
    outcome = get(lit([*LOOKUP_STEPS, "duplicate"]), "progress")
    return (
        trace.rows.join(retained, ROW_NO, "left_anti")
        .withColumn("outcome", outcome)
        .drop("progress")
    )
