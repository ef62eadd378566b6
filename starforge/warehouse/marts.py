"""Denormalized data marts for reporting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from starforge.functions.money import cents, cents_to_decimal
from starforge.operators.columns import union_by_name
from starforge.plans.star import BuiltStar, Star, open_star
from starforge.schema import FACTS
from starforge.session import shuffled_into
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore

# Each summary task holds its rows in several sort buffers and hash tables at once, so size partitions by row count.
SUMMARY_TASK_ROWS = 500_000

_MART_ATTRIBUTES = {
    "dim_customer": ["customer_id", "state AS customer_state"],
    "dim_location": ["latitude", "longitude"],
    "dim_product": ["product_id", "category_en"],
    "dim_seller": ["seller_id", "state AS seller_state"],
    "dim_order_status": ["status"],
    "dim_fx": ["rate"],
    "dim_date": ["date", "year", "month", "season"],
}
_MART_COLUMNS = [
    *("order_item_sk", "order_id", "date", "year", "month", "season", "status"),
    *(
        "customer_id",
        "customer_state",
        "latitude",
        "longitude",
        "product_id",
        "category_en",
    ),
    *(
        "seller_id",
        "seller_state",
        "rate",
        "price_brl",
        "price_pln",
        "price_brl_real",
        "freight_value",
        "delay_days",
    ),
]


def order_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store one summary row per order across the three fact tables, which each cover different orders."""
    store = TableStore(spark, target)
    star = open_star(spark, source, settings)
    summary = summarize_orders(star)
    num_partitions = max(
        _count_source_rows(star) // SUMMARY_TASK_ROWS + 1,
        spark.sparkContext.defaultParallelism,
    )
    with shuffled_into(spark, num_partitions):
        return store.save("order_summary", summary)


def _count_source_rows(star: Star) -> int:
    """Count the rows that the summary shuffles by order, without building any fact table."""
    if isinstance(star, BuiltStar):
        names = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")
        return union_by_name(
            star.extracts.read(name, "order_id") for name in names
        ).count()
    return union_by_name(star[name].select("order_id") for name in FACTS).count()


def summarize_orders(star: Star) -> DataFrame:
    """Aggregate the facts by order, using a union rather than a join to avoid fan-out."""
    per_seller = (
        star.nominal_items()
        .groupBy("order_id", "seller_sk")
        .agg(
            count("*").alias("items"),
            F.sum(cents("price_brl")).alias("price"),
            F.sum(cents("freight_value")).alias("freight"),
            F.max("delay_days").alias("delay_days"),
        )
    )
    payments = star["fact_payment"].select(
        "order_id", lit(1).alias("payment"), cents("value_brl").alias("paid")
    )
    reviews = star["fact_review"].selectExpr("order_id", "1 AS review", "score")
    return (
        union_by_name([per_seller, payments, reviews])
        .groupBy("order_id")
        .agg(
            expr("coalesce(sum(items), 0) AS items"),
            count("payment").alias("payments"),
            count("review").alias("reviews"),
            count("seller_sk").alias("sellers"),
            *(
                cents_to_decimal(F.sum(name)).alias(f"{name}_brl")
                for name in ("price", "freight", "paid")
            ),
            F.max("delay_days").alias("delay_days"),
            avg("score").alias("mean_score"),
        )
    )


def export_item_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the order item fact with its dimension attributes, as plain Parquet in `item_mart/year=Y/month=M`."""
    star = open_star(spark, source, settings, dense=True)
    rows = star["fact_order_item"]
    for dimension, attributes in _MART_ATTRIBUTES.items():
        rows = star.attach(rows, dimension, *attributes)
    return TableStore(spark, target).export(
        "item_mart", rows.selectExpr(*_MART_COLUMNS), ["year", "month"]
    )
