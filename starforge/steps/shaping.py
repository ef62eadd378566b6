"""Projection, rename, cast and union steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starforge.operators import columns
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import (
    ORDER_COLUMNS,
    PRODUCT_LISTING_COLUMNS,
    PURCHASED,
    ROW_NO,
)
from starforge.sources.order_files import accepted_records, judge_records


def project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the order columns that the payment fact needs. All others are pruned from the scan."""
    return Extracts(spark, source).read(
        "raw_orders", ROW_NO, "order_id", "customer_id", PURCHASED
    )


def drop_columns(spark: SparkSession, source: str) -> DataFrame:
    """Drop the product listing columns, which the product dimension does not use."""
    return Extracts(spark, source)["raw_products"].drop(*PRODUCT_LISTING_COLUMNS)


def rename_positional(spark: SparkSession, source: str) -> DataFrame:
    """Rename geolocation columns by position to match the location dimension."""
    return Extracts(spark, source)["raw_geolocation"].toDF(
        ROW_NO, "zip", "latitude", "longitude", "city", "state"
    )


def rename_columns(spark: SparkSession, source: str) -> DataFrame:
    """Rename payment columns to match the payment fact."""
    column_mapping = {
        "payment_installments": "installments",
        "payment_value": "value_brl",
    }
    return Extracts(spark, source)["raw_payments"].withColumnsRenamed(column_mapping)


def move_column(spark: SparkSession, source: str) -> DataFrame:
    """Reorder seller columns so that `state` follows the seller ID."""
    return columns.move_column(Extracts(spark, source)["raw_sellers"], "state", 2)


def drop_null_rows(spark: SparkSession, source: str) -> DataFrame:
    """Drop order rows with a null status."""
    return Extracts(spark, source).read("raw_orders", ROW_NO, "order_status").dropna()


def timestamps_to_dates(spark: SparkSession, source: str) -> DataFrame:
    """Truncate every order timestamp to a date."""
    return columns.timestamps_to_dates(Extracts(spark, source)["raw_orders"])


def cast_string(spark: SparkSession, source: str) -> DataFrame:
    """Cast customer zip codes to digit-only strings without leading zeros."""
    return columns.conform_to_schema(
        Extracts(spark, source)["raw_customers"], {ROW_NO: "bigint", "zip": "string"}
    )


def cast_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Cast payment installments to tinyint. Out-of-range values become null instead of overflowing."""
    payments = Extracts(spark, source).read(
        "raw_payments", ROW_NO, "payment_installments"
    )
    return payments.withColumn(
        "installments", col("payment_installments").try_cast("tinyint")
    )


def union_batches(spark: SparkSession, source: str) -> DataFrame:
    """Union the order extract with the accepted records from all order files, keeping duplicates."""
    extracts = Extracts(spark, source)
    batches = [
        extracts["raw_orders"],
        accepted_records(judge_records(extracts["order_files"])),
    ]
    return columns.union_by_name(batches).select(ORDER_COLUMNS)
