"""Delivery reports: delays by route, freight by distance and open order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide

from starforge.functions.geo import distance_km
from starforge.operators.lookups import lookup
from starforge.operators.series import running_window, fill_missing_periods
from starforge.plans.star import open_star
from starforge.quality.places import distinct_points, median_centres
from starforge.session import materialize_as_parquet
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import DELIVERED, ESTIMATED, PURCHASED

DISTANCE_BAND_KM = 250


def delivery_by_route(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the late delivery rate and delay statistics per seller state and customer state.

    The exact 90th percentile comes from a histogram with one row per route and day of delay.
    """
    star = open_star(spark, source, settings)
    items = star.attach(star.nominal_items(), "dim_seller", "state AS seller_state")
    items = star.attach(items, "dim_customer", "state AS customer_state")
    route_cols = ["seller_state", "customer_state"]
    histogram = items.groupBy(*route_cols, "delay_days").agg(
        count("*").alias("items"),
        F.sum("is_delivered").alias("delivered"),
        count("delay_days").alias("timed"),
        F.sum("is_late").alias("late"),
    )
    known_delay_count = F.sum("timed")
    reaches_p90 = 10 * known_delay_count.over(
        running_window("delay_days", route_cols)
    ) >= 9 * known_delay_count.over(Window.partitionBy(*route_cols))
    return (
        histogram.withColumn("past_p90", reaches_p90)
        .groupBy(*route_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("items", "delivered", "timed", "late")
            ),
            try_divide(F.sum("late"), known_delay_count).alias("late_share"),
            try_divide(expr("sum(delay_days * timed)"), known_delay_count).alias(
                "mean_delay"
            ),
            expr("min(delay_days) FILTER (WHERE past_p90) AS p90_delay"),
        )
    )


def freight_by_distance(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean freight and late delivery rate, bucketed by distance between seller and customer zip centres."""
    star = open_star(spark, source, settings)
    locations = star.members("dim_location").selectExpr(
        "string(zip) AS zip", "latitude AS lat", "longitude AS lng"
    )
    zip_centres = materialize_as_parquet(
        median_centres(distinct_points(locations)).drop("points")
    )
    items = star.nominal_items()
    for party in ("seller", "customer"):
        coordinates = lookup(
            star.members(f"dim_{party}"), zip_centres, "zip"
        ).selectExpr(
            f"{party}_sk", f"latitude AS {party}_lat", f"longitude AS {party}_lng"
        )
        items = lookup(items, coordinates, f"{party}_sk", "left")
    with_distance = items.withColumn(
        "km", distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    return with_distance.groupBy(
        expr(f"int(floor(km / {DISTANCE_BAND_KM}) * {DISTANCE_BAND_KM}) AS from_km")
    ).agg(
        count("*").alias("items"),
        avg("km").alias("mean_km"),
        avg("freight_value").alias("mean_freight"),
        try_divide(F.sum("is_late"), count("delay_days")).alias("late_share"),
    )


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count the open orders on each day, and those that have reached their estimated delivery date.

    The counts are running sums of +1 on the day an order enters a state and -1 on the day it is delivered,
    so the cost does not depend on how long orders stay open.
    """
    latest_orders = Extracts(spark, source).last_rows(
        "raw_orders", "order_id", PURCHASED, DELIVERED, ESTIMATED
    )
    orders = latest_orders.filter(f"{DELIVERED} >= {PURCHASED}").selectExpr(
        f"date({PURCHASED}) AS opened",
        f"date({DELIVERED}) AS closed",
        # Cap the due date at the delivery date, so the +1 and -1 cancel out for on-time orders.
        f"greatest(opened, least(date({ESTIMATED}), closed)) AS due",
    )
    events = orders.unpivot([], orders.columns, "event", "date")
    daily_counts = events.groupBy("date").agg(
        *(count_if(col("event") == name).alias(name) for name in orders.columns)
    )
    return fill_missing_periods(daily_counts, "date", "1 DAY").select(
        *("date", "opened", "closed"),
        expr("sum(opened - closed)").over(running_window("date")).alias("under_way"),
        expr("sum(due - closed)").over(running_window("date")).alias("overdue"),
    )
