"""Forecast each state's daily orders."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    try_divide,
    weekday,
    when,
)

from starforge.functions.calendar import day_of
from starforge.models.training import publish_model
from starforge.operators.lookups import lookup
from starforge.operators.series import date_spine, densify
from starforge.session import materialize
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED

FORECAST_FROM = date(2018, 9, 1)
HALF_LIFE_WEEKS = 8.0


def demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hold_out_from: date = FORECAST_FROM,
    days: int = 28,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual daily orders per customer state, training on all days before `hold_out_from`.

    State-level series are too noisy to fit a trend, so total demand is forecast as a linear trend times
    weekday seasonality and then allocated to states by their share. Observation weights decay
    exponentially with a half-life of `half_life_weeks`.
    """
    extracts = Extracts(spark, source).open("raw_orders", "raw_customers")
    orders = extracts.first_rows("raw_orders", "order_id", "customer_id", PURCHASED)
    orders_with_state = lookup(
        orders,
        extracts.first_rows("raw_customers", "customer_id", "state"),
        "customer_id",
    )
    order_dates = orders_with_state.select(
        "state", day_of(PURCHASED).alias("date")
    ).dropna()
    daily_counts = materialize(order_dates.groupBy("state", "date").count())
    history = daily_counts.filter(col("date") < hold_out_from)

    earliest_date = history.agg(F.min("date")).first()[0] or hold_out_from
    history_start = min(earliest_date, hold_out_from - timedelta(weeks=1))
    forecast_end = hold_out_from + timedelta(days - 1)
    # Measure age in whole weeks so that all weekdays are weighted equally.
    weight = expr(
        f"pow(0.5, (datediff(DATE '{hold_out_from}', date) - 1) DIV 7 / {half_life_weeks}D)"
    )
    states = history.groupBy("state").agg(
        F.sum(weight * col("count")).alias("recent"),
        lit(hold_out_from).alias("first"),
        lit(forecast_end).alias("last"),
    )
    state_days = densify(daily_counts, date_spine(states), ["state", "date"]).join(
        broadcast(
            _forecast_market_demand(
                history, weight, history_start, hold_out_from, forecast_end
            )
        ),
        "date",
    )
    forecast = state_days.selectExpr(
        "state",
        "date",
        "coalesce(count, 0) AS actual_orders",
        "recent * outlook AS forecast_orders",
    )
    evaluate = partial(
        _compute_forecast_errors,
        last_week=history.filter(col("date") >= hold_out_from - timedelta(7)),
    )
    return publish_model(
        TableStore(spark, target), "demand_forecast", forecast, evaluate
    )


def _compute_forecast_errors(forecast: DataFrame, last_week: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and of a seasonal naive baseline repeating each state's last week."""
    baseline = last_week.selectExpr(
        "state", "weekday(date) AS weekday", "count AS repeated"
    )
    return (
        forecast.withColumn("weekday", weekday("date"))
        .join(baseline, ["state", "weekday"], "left")
        .selectExpr(
            "sum(actual_orders) AS actual_orders",
            "sum(abs(forecast_orders - actual_orders)) AS absolute_error",
            "sum(abs(coalesce(repeated, 0) - actual_orders)) AS error_of_repeated_week",
        )
    )


def _forecast_market_demand(
    history: DataFrame, weight: Column, history_start: date, start: date, end: date
) -> DataFrame:
    """Forecast daily orders from `start` to `end` as a fraction of the weighted order total before `start`."""
    spine = date_spine(
        history.sparkSession.sql(
            f"SELECT DATE '{history_start}' AS first, DATE '{end}' AS last"
        )
    )
    daily_totals = densify(
        history.groupBy("date").agg(F.sum("count").alias("orders")), spine, "date"
    ).select(
        "date",
        datediff("date", lit(start)).cast("double").alias("day"),
        coalesce("orders", lit(0)).alias("orders"),
        when(col("date") < start, weight).otherwise(0).alias("weight"),
    )
    global_window = Window.partitionBy()
    day = col("day")
    orders = col("orders")

    def weighted_mean(
        value: Column, weight_col: str, window: WindowSpec = global_window
    ) -> Column:
        return try_divide(
            F.sum(value * col(weight_col)).over(window), F.sum(weight_col).over(window)
        )

    with_seasonality = daily_totals.withColumn(
        "usual", weighted_mean(orders, "weight", Window.partitionBy(weekday("date")))
    )
    deseasonalised = try_divide(orders, col("usual"))
    terms = {"x": day, "y": deseasonalised, "xx": day * day, "xy": day * deseasonalised}
    moments = with_seasonality.withColumn(
        "say", expr("IF(usual > 0, weight, 0)")
    ).select(
        "*",
        F.sum(orders * col("weight")).over(global_window).alias("total"),
        *(weighted_mean(term, "say").alias(name) for name, term in terms.items()),
    )
    trend = "y + coalesce(try_divide(xy - x * y, xx - x * x), 0) * (day - x)"
    forecast_expr = f"greatest(try_divide(({trend}) * usual, total), 0D) AS outlook"
    return moments.filter("day >= 0").selectExpr("date", forecast_expr)
