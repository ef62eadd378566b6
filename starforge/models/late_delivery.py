"""Predict at purchase time which orders will arrive late."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, month

from starforge.functions.calendar import day_of, elapsed_days
from starforge.functions.delivery import delivery_measures
from starforge.models.routes import ROUTE_EXTRACTS, with_route
from starforge.models.training import (
    HOLD_OUT_FROM,
    feature_vector,
    publish_model,
    evaluate_risk_scores,
    with_uniform_prior,
)
from starforge.operators.lookups import lookup
from starforge.parallel import run_concurrently
from starforge.session import materialize, materialize_as_parquet
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import DELIVERED, ESTIMATED, ORDER_COLUMNS, PURCHASED

# Columns that are target-encoded with their historical late rate.
_HISTORY_GROUPS = ("seller_id", "customer_state", "month")
# Smoothing pseudo-count: each group is treated as having this many extra shipments at the overall late rate.
_PRIOR_SHIPMENTS = 15
_FEATURES = (
    *(
        "ln(greatest(promised_days, 1))",
        "ln(1 + km)",
        "sqrt(km)",
        "km IS NULL",
        "ln(1 + sellers)",
    ),
    *(f"{group_col}_odds" for group_col in _HISTORY_GROUPS),
)


def late_delivery_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Train on earlier delivered orders and predict each held-out order's risk of arriving at least a day late.

    The features are the promised lead time, the maximum distance, the seller count, and the historical
    late rates by seller, customer state and calendar month.
    """
    shipments = materialize(
        _build_shipments(
            Extracts(spark, source).open(*ROUTE_EXTRACTS), settings, hold_out_from
        )
    )
    late_stats = _compute_late_stats(shipments.filter("training"))
    orders = materialize(_build_order_features(shipments, late_stats))
    features = feature_vector(*_FEATURES)
    # With so few features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="is_late", predictionCol="risk"
    )
    train_df = with_uniform_prior(orders.filter("training"), "is_late").select(
        "is_late", features
    )
    model = regression.setRegParam(1e-3).setTol(1e-3).fit(train_df)
    scored = model.transform(
        orders.filter("NOT training").select("order_id", "is_late", features)
    )
    return publish_model(
        TableStore(spark, target),
        "late_delivery",
        scored.drop("features"),
        lambda df: evaluate_risk_scores(df, "is_late"),
        model,
        {f"by_{group_col}": stats for group_col, stats in late_stats.items()},
    )


def _compute_late_stats(history: DataFrame) -> dict[str, DataFrame]:
    """Count total and late shipments by each grouping column, and attach the smoothed overall late rate."""
    overall_rate = history.agg(
        expr("(coalesce(sum(is_late), 0) + 1) / (count(*) + 2)")
    ).first()[0]
    agg_exprs = [
        count("*").alias("shipped"),
        F.sum("is_late").alias("late"),
        lit(overall_rate).alias("overall"),
    ]
    return run_concurrently(
        history.sparkSession,
        lambda group_col: materialize_as_parquet(
            history.groupBy(group_col).agg(*agg_exprs)
        ),
        _HISTORY_GROUPS,
    )


def _build_order_features(
    shipments: DataFrame, late_stats: dict[str, DataFrame]
) -> DataFrame:
    """Aggregate shipments to one row per order, taking the maximum distance and late log odds."""
    for group_col, stats in late_stats.items():
        shipments = _with_late_log_odds(shipments, stats, group_col)
    return shipments.groupBy("order_id", "is_late", "training", "promised_days").agg(
        F.max("km").alias("km"),
        count("seller_id").alias("sellers"),
        *(
            F.max(f"{group_col}_odds").alias(f"{group_col}_odds")
            for group_col in _HISTORY_GROUPS
        ),
    )


def _build_shipments(
    extracts: Extracts, settings: Settings, hold_out_from: date
) -> DataFrame:
    """Return one row per delivered order and seller. An order without items gets one row with a null seller."""
    latest_orders = extracts.last_rows("raw_orders", *ORDER_COLUMNS).dropna(
        subset=[PURCHASED, DELIVERED, ESTIMATED]
    )
    orders = latest_orders.filter(
        col("order_status") == settings.delivered_status
    ).select(
        "order_id",
        "customer_id",
        delivery_measures(settings.delivered_status)["is_late"].alias("is_late"),
        (day_of(PURCHASED) < hold_out_from).alias("training"),
        month(PURCHASED).alias("month"),
        elapsed_days(col(ESTIMATED), col(PURCHASED)).alias("promised_days"),
    )
    order_sellers = extracts.read("raw_order_items", "order_id", "seller_id").distinct()
    orders_without_items = orders.join(
        order_sellers.select("order_id").distinct(), "order_id", "left_anti"
    )
    return with_route(
        lookup(order_sellers, orders, "order_id").unionByName(
            orders_without_items, allowMissingColumns=True
        ),
        extracts,
    )


def _with_late_log_odds(
    shipments: DataFrame, stats: DataFrame, group_col: str
) -> DataFrame:
    """Add the log odds ratio of the group's late rate to the overall rate, using leave-one-out on training rows."""
    other_late = "late - IF(training, is_late, 0)"
    other_shipped = "shipped - int(training)"
    smoothed_rate = f"(({other_late} + {_PRIOR_SHIPMENTS} * overall) / ({other_shipped} + {_PRIOR_SHIPMENTS}))"
    log_odds_ratio = f"coalesce(ln({smoothed_rate} / (1 - {smoothed_rate})) - ln(overall / (1 - overall)), 0)"
    return lookup(shipments, stats, group_col, "left").selectExpr(
        *shipments.columns, f"{log_odds_ratio} AS {group_col}_odds"
    )
