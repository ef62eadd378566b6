"""Load planning utilities: hot key detection and referentially consistent sampling for trial runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starforge.operators.columns import prepend_labels, union_by_name
from starforge.operators.lookups import lookup
from starforge.parallel import run_concurrently
from starforge.session import scratch_folder
from starforge.sources.extracts import Extracts

HOT_KEY_COLUMNS = (
    ("raw_order_items", "order_id"),
    ("raw_order_items", "product_id"),
    ("raw_order_items", "seller_id"),
    ("raw_orders", "customer_id"),
    ("raw_geolocation", "zip"),
)
SAMPLED_EXTRACTS = {
    "raw_orders": "order_rows",
    "raw_order_items": "item_rows",
    "raw_payments": "payment_rows",
    "raw_reviews": "review_rows",
}

# A frequent-items sketch of this size has an error below 0.1% of the row count. A 0.75% threshold therefore
# reports every value with at least 1% of the rows and none with under 0.5%; at most 200 values can reach 0.5%.
_MAX_TRACKED_VALUES = 5000
_MIN_HOT_KEY_SHARE = 0.0075
_MAX_HOT_KEYS = 200
_SAMPLE_SEED = 20160904


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find key values that account for about 1% or more of an extract's rows, in one pass with bounded memory."""
    extracts = Extracts(spark, source)

    def find_hot_keys(name: str, column: str) -> DataFrame:
        sketch = (
            extracts.read(name, column)
            .dropna()
            .selectExpr(
                f"approx_top_k({column}, {_MAX_HOT_KEYS}, {_MAX_TRACKED_VALUES}) AS top",
                "count(*) AS total_rows",
            )
        )
        frequent_items = sketch.selectExpr("inline(top)", "total_rows").filter(
            f"count >= {_MIN_HOT_KEY_SHARE} * total_rows"
        )
        hot_keys = frequent_items.selectExpr(
            "string(item) AS key_value", "count AS estimated_rows", "total_rows"
        )
        return prepend_labels(hot_keys, table_name=name, column_name=column)

    return union_by_name(find_hot_keys(*key) for key in HOT_KEY_COLUMNS)


def sample_orders(
    spark: SparkSession, source: str, target: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a sample of the orders, with all their items, payments and reviews, to a new folder of extracts.

    Returns one row per sampled order with its row count in each of the four written extracts.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    extracts = Extracts(spark, source)
    output_dir = target or scratch_folder(spark, "sample")
    sample_filter = _is_sampled(fraction)
    order_ids = extracts.read("raw_orders", "order_id").filter(sample_filter).distinct()

    def write_sample(name: str) -> None:
        # The hash filter samples each extract at scan time; the semi join only removes orphan rows.
        sampled_rows = extracts[name].filter(sample_filter)
        matched_rows = (
            sampled_rows
            if name == "raw_orders"
            else lookup(sampled_rows, order_ids, "order_id", "left_semi")
        )
        matched_rows.select(sampled_rows.columns).write.parquet(
            f"{output_dir}/{name}.parquet"
        )

    run_concurrently(spark, write_sample, SAMPLED_EXTRACTS)
    sample = Extracts(spark, output_dir).open(*SAMPLED_EXTRACTS)
    written_rows = union_by_name(
        prepend_labels(sample.read(name, "order_id"), extract=name)
        for name in SAMPLED_EXTRACTS
    )
    count_exprs = [
        count_if(col("extract") == name).alias(count_col)
        for name, count_col in SAMPLED_EXTRACTS.items()
    ]
    return written_rows.groupBy("order_id").agg(*count_exprs)


def _is_sampled(fraction: float) -> Column:
    """Return a deterministic predicate that selects about `fraction` of order ids, based only on the id's hash."""
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(_SAMPLE_SEED), "order_id"), 11) / 2**53
    )
    return isnotnull("order_id") & (normalized_hash < fraction)
