"""Date spine and time series steps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, isnotnull, lag

from starforge.functions.calendar import day_of, month_start
from starforge.operators import series
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED

_STATUS = ["order_status"]


def date_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest and latest dates across purchases and reviews."""
    extracts = Extracts(spark, source)
    return series.date_bounds(
        (extracts["raw_orders"], PURCHASED),
        (extracts["raw_reviews"], "review_creation_date"),
    )


def date_spine(spark: SparkSession, source: str) -> DataFrame:
    """Generate one row per day from the earliest to the latest purchase or review."""
    return series.date_spine(date_bounds(spark, source)).select("date")


def densify_series(spark: SparkSession, source: str) -> DataFrame:
    """Count order rows by purchase date over the full date spine; days without orders have a null count."""
    orders_by_day = Extracts(spark, source)["raw_orders"].groupBy(
        day_of(PURCHASED).alias("date")
    )
    return series.densify(
        orders_by_day.agg(count("*").alias("order_rows")),
        date_spine(spark, source),
        "date",
    )


def cumulative_product(spark: SparkSession, source: str) -> DataFrame:
    """Compound monthly growth in order row counts into an index per status, skipping months without orders."""
    previous_count = lag("order_rows").over(
        Window.partitionBy(_STATUS).orderBy("month")
    )
    monthly_counts = _monthly_orders(Extracts(spark, source)).withColumn(
        "growth", col("order_rows") / previous_count
    )
    return monthly_counts.withColumn(
        "volume_index", series.cumulative_product("growth", "month", _STATUS)
    )


def last_value_scalar(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly order row counts per status, with the count for that status's latest month as `base`."""
    monthly_counts = _monthly_orders(Extracts(spark, source))
    return monthly_counts.withColumn(
        "base", series.final_value("order_rows", "month", _STATUS)
    )


def _monthly_orders(extracts: Extracts) -> DataFrame:
    dated_orders = extracts["raw_orders"].filter(isnotnull(PURCHASED))
    return dated_orders.groupBy(*_STATUS, month_start(PURCHASED).alias("month")).agg(
        count("*").alias("order_rows")
    )
