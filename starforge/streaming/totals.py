"""Maintain daily and weekly aggregates. Late-arriving rows update the period they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starforge.functions.calendar import day_of, week_start
from starforge.functions.money import convert, total
from starforge.operators.columns import conform_to_schema
from starforge.operators.dedup import keep_first
from starforge.operators.lookups import lookup_rate
from starforge.plans.star import BuiltStar
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.buckets import BucketedTable
from starforge.sinks.store import Change, TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import LAYOUTS, PURCHASED, ROW_NO
from starforge.streaming.runner import (
    write_bucketed,
    process_available_batches,
    deduplicate_stream,
    open_stream,
)

WINDOW_WEEKS = 4
LOW_SCORE_THRESHOLD = 2

_COUNTED_REVIEWS = "counted_reviews"


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain daily sales in BRL and PLN from a stream of order items. Duplicate rows are counted once."""
    store = TableStore(spark, target)
    extracts = Extracts(spark, source)
    rates = BuiltStar(extracts, settings)["dim_fx"]
    orders_with_rates = lookup_rate(
        extracts.first_rows("raw_orders", "order_id", PURCHASED), PURCHASED, rates
    )
    orders = write_bucketed(
        orders_with_rates.select("order_id", day_of(PURCHASED).alias("date"), "rate"),
        "order_id",
    )
    items = open_stream(extracts, "raw_order_items", store, inbox)

    def update_totals(change: Change, batch: DataFrame) -> None:
        sales = (
            batch.join(orders, "order_id")
            .groupBy("date")
            .agg(
                count("*").alias("items"),
                total("price").alias("revenue_brl"),
                total(convert(col("price"), col("rate"))).alias("revenue_pln"),
            )
        )
        change.replace(
            "daily_sales", _add_to_stored_totals(store, "daily_sales", sales)
        )

    return process_available_batches(
        deduplicate_stream(items, list(LAYOUTS["raw_order_items"].types)),
        store,
        "daily_sales",
        update_totals,
    )


def stream_review_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Aggregate review scores over four-week sliding windows that start every Monday.

    Only the row with the lowest `row_no` per review is counted, even if it arrives out of order. Spark's
    streaming aggregations do not support retractions, so each review's counted row is tracked in a state
    table, bucketed so that only the micro-batch is shuffled.
    """
    store = TableStore(spark, target)
    reviews = open_stream(Extracts(spark, source), "raw_reviews", store, inbox).select(
        "review_id",
        ROW_NO,
        week_start("review_creation_date").alias("week"),
        expr("review_score AS score"),
    )
    windows = process_available_batches(
        reviews.dropna().filter("score BETWEEN 1 AND 5"),
        store,
        "review_windows",
        _update_review_counts,
    )
    return windows.selectExpr(
        "window_start", "reviews", "low_reviews", "points / reviews AS mean_score"
    )


def _update_review_counts(change: Change, batch: DataFrame) -> None:
    """Add reviews that are new or have a lower `row_no` to their windows, and retract the rows they supersede."""
    store = change.store
    batch_number = change.marks.get(_COUNTED_REVIEWS, 0) + 1
    change.marks[_COUNTED_REVIEWS] = batch_number
    candidates = materialize(
        keep_first(batch, ["review_id"], ROW_NO).withColumn("batch", lit(batch_number))
    )
    state_table = BucketedTable(
        store.spark,
        f"{store.root}/_streams/{_COUNTED_REVIEWS}",
        dict(candidates.dtypes),
        "review_id",
    )
    # Read only earlier batches: an attempt that failed before committing may have already written this batch's rows.
    committed_rows = (
        state_table.read()
        .filter(f"batch < {batch_number}")
        .join(candidates, "review_id", "left_semi")
    )
    previous_rows = committed_rows.groupBy("review_id").agg(
        expr(f"min(struct({ROW_NO}, week, score)) AS old")
    )
    joined = candidates.join(previous_rows, "review_id", "left")
    updates = materialize(joined.filter(f"old IS NULL OR {ROW_NO} < old.{ROW_NO}"))
    signed_rows = updates.selectExpr(
        "stack(2, 1, week, score, -1, old.week, old.score) AS (sign, week, score)"
    ).dropna()
    window_start_expr = f"explode(sequence(week - {7 * (WINDOW_WEEKS - 1)}, week, INTERVAL 7 DAY)) AS window_start"
    deltas = (
        signed_rows.groupBy("week", "score")
        .agg(F.sum("sign").alias("reviews"))
        .selectExpr(
            window_start_expr,
            "reviews",
            f"IF(score <= {LOW_SCORE_THRESHOLD}, reviews, 0) AS low_reviews",
            "reviews * score AS points",
        )
    )
    state_table.append(updates.drop("old"))
    change.replace(
        "review_windows",
        _add_to_stored_totals(store, "review_windows", deltas).filter("reviews > 0"),
    )


def _add_to_stored_totals(
    store: TableStore, table: str, deltas: DataFrame
) -> DataFrame:
    """Return the stored totals plus `deltas`, with one row per period. The first column must be the period."""
    period, *measures = deltas.columns
    combined = deltas.unionByName(store.read(table)) if table in store else deltas
    return conform_to_schema(
        combined.groupBy(period).agg(*(F.sum(name).alias(name) for name in measures)),
        dict(deltas.dtypes),
    )
