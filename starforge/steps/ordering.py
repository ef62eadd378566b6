"""Deduplication, row numbering and null filling steps based on extract row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starforge.operators import dedup, filling
from starforge.operators.lookups import lookup
from starforge.operators.numbering import add_surrogate_key
from starforge.plans.facts import ORDER_LINE
from starforge.quality.profiles import preview
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import DELIVERED, ROW_NO


def dedup_rows(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate geolocation rows, keeping the `row_no` of each first occurrence."""
    return dedup.dedup_rows(Extracts(spark, source)["raw_geolocation"], ROW_NO)


def dedup_keep_first(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate order items, keeping the first row per order line."""
    return dedup.keep_first(
        Extracts(spark, source)["raw_order_items"], ORDER_LINE, ROW_NO
    )


def distinct_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct order statuses."""
    return dedup.distinct_values(Extracts(spark, source)["raw_orders"], "order_status")


def surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive surrogate keys to item rows in extract order, starting at 1."""
    return add_surrogate_key(Extracts(spark, source)["raw_order_items"], "sk", [ROW_NO])


def sort_rows(spark: SparkSession, source: str) -> DataFrame:
    """Assign each order row its position when sorted by status, nulls first."""
    orders = Extracts(spark, source).read("raw_orders", "order_status", ROW_NO)
    return add_surrogate_key(orders, "position", orders.columns)


def preview_rows(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the order extract."""
    return preview(Extracts(spark, source)["raw_orders"], ROW_NO, rows)


def count_over_group(spark: SparkSession, source: str) -> DataFrame:
    """Add the per-order count of non-null review IDs to each review row.

    The count is aggregated and joined back to avoid skew: a window would send all rows of a hot key to one task.
    """
    reviews = Extracts(spark, source).read(
        "raw_reviews", "order_id", ROW_NO, "review_id"
    )
    counts = reviews.groupBy("order_id").agg(count("review_id").alias("order_reviews"))
    return lookup(reviews, counts, "order_id", "left")


def forward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Fill null delivery timestamps with the previous non-null value in extract order."""
    return filling.forward_fill(
        Extracts(spark, source).read("raw_orders", ROW_NO, DELIVERED), DELIVERED, ROW_NO
    )


def backward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Fill null delivery timestamps with the next non-null value in extract order."""
    return filling.backward_fill(
        Extracts(spark, source).read("raw_orders", ROW_NO, DELIVERED), DELIVERED, ROW_NO
    )
