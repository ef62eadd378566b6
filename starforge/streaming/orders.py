"""Maintain one up-to-date row per order from streams of order files and payments.

Both jobs aggregate in Spark's state store, so each micro-batch reads and writes only the affected orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct, when

from starforge.functions.money import total
from starforge.operators.columns import union_by_name
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import DELIVERED, LAYOUTS, PURCHASED, ROW_NO
from starforge.sources.order_files import (
    RECENCY,
    accepted_records,
    judge_records,
    rejected_records,
)
from starforge.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    open_stream,
    start,
)

REJECTED_RECORDS = "rejected_streamed_records"


def stream_order_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert each order's latest status from order files, which may arrive out of order.

    Rejected records are written with their rejection reason to the Parquet directory `rejected_streamed_records`.
    """
    store = TableStore(spark, target)
    records = judge_records(
        open_stream(Extracts(spark, source), "order_files", store, inbox)
    )
    latest_records = (
        accepted_records(records)
        .groupBy("order_id")
        .agg(
            F.max(struct(*RECENCY, "order_status", DELIVERED)).alias("latest"),
            count("*").alias("records"),
        )
    )
    current_status = latest_records.select(
        "order_id",
        *(
            f"latest.{name}"
            for name in ("order_status", DELIVERED, "exported_at", "file_no")
        ),
        "records",
    )
    rejects_writer = (
        rejected_records(records)
        .writeStream.format("parquet")
        .option("path", f"{store.root}/{REJECTED_RECORDS}")
    )
    rejects_query = start(rejects_writer, store, REJECTED_RECORDS)
    try:
        return _upsert_orders(current_status, store, "order_status")
    finally:
        rejects_query.awaitTermination()


def stream_order_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Reconcile payments with orders regardless of arrival order, and flag those still unmatched.

    Both streams are aggregated into one state row per order, retained indefinitely so that either side can
    arrive late. A stream-stream join would have to keep every row from both sides in state.
    """
    store = TableStore(spark, target)
    extracts = Extracts(spark, source)
    orders, payments = (
        open_stream(extracts, name, store, inbox).filter("order_id IS NOT NULL")
        for name in ("raw_orders", "raw_payments")
    )
    deduped_payments = deduplicate_stream(payments, list(LAYOUTS["raw_payments"].types))
    payment_events = deduped_payments.selectExpr(
        "order_id", "payment_value", "1 AS payment"
    )
    order_events = orders.select("order_id", ROW_NO, PURCHASED)
    outcome = (
        when(count(ROW_NO) == 0, "no_order")
        .when(count("payment") == 0, "unpaid")
        .otherwise("matched")
    )
    reconciled = (
        union_by_name([order_events, payment_events])
        .groupBy("order_id")
        .agg(
            min_by(PURCHASED, ROW_NO).alias("purchased_at"),
            count("payment").alias("payments"),
            total("payment_value").alias("paid_brl"),
            outcome.alias("outcome"),
        )
    )
    return _upsert_orders(reconciled, store, "order_payments")


def _upsert_orders(orders: DataFrame, store: TableStore, table: str) -> DataFrame:
    return process_available_batches(
        orders,
        store,
        table,
        lambda change, batch: change.upsert(table, batch, ["order_id"]),
    )
