"""Predict an item's freight from its product and route, to quote shipping and detect overcharges."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
)

from starforge.functions.calendar import day_of
from starforge.models.routes import ROUTE_EXTRACTS, with_route
from starforge.models.training import HOLD_OUT_FROM, feature_vector, publish_model
from starforge.operators.lookups import lookup
from starforge.session import materialize
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PRODUCT_SIZE_COLUMNS, PURCHASED, ROW_NO

# Inputs are transformed as ln(1 + x / scale), so a mistyped weight or price inflates the prediction at
# most polynomially. Only distance, which is naturally bounded, also gets square-root terms.
_LOG_SCALES = {"kg": (0.2, 1, 10), "litres": (1, 30), "km": (1, 300), "price": (1, 300)}
_FEATURES = (
    *(
        f"ln(1 + {name} / {scale})"
        for name, scales in _LOG_SCALES.items()
        for scale in scales
    ),
    *(f"{name} IS NULL" for name in _LOG_SCALES),
    "sqrt(km)",
    "ln(1 + kg) * ln(1 + km)",
    "ln(1 + kg) * sqrt(km)",
    "IF(km IS NULL, ln(1 + kg), 0)",
    "same_state",
)
# Cap the exponent so that sums of the predictions do not overflow a double.
_MAX_EXPONENT = 600


def freight_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Train on items purchased before `hold_out_from` and predict freight for the rest.

    The regression fits log freight, which limits the influence of overcharges and predicts a typical
    charge. It is solved in a single pass over the items.
    """
    items = materialize(
        _items(
            Extracts(spark, source).open(*ROUTE_EXTRACTS, "raw_products"), hold_out_from
        )
    )
    features = feature_vector(*_FEATURES)
    train_df = items.filter("training")
    test_df = items.filter("NOT training")
    (median,) = train_df.agg(percentile_approx("freight_value", 0.5)).first()
    if median is None:
        model = None
        predictions = test_df.withColumn("predicted_freight", lit(0.0))
    else:
        examples = train_df.select(features, log("freight_value").alias("label"))
        model = LinearRegression(regParam=1e-6, solver="normal").fit(examples)
        predicted_freight = exp(least("prediction", lit(_MAX_EXPONENT)))
        predictions = model.transform(test_df.select("*", features)).withColumn(
            "predicted_freight", predicted_freight
        )

    def evaluate(scored: DataFrame) -> DataFrame:
        return scored.agg(
            count("*").alias("held_out_rows"),
            expr("avg(abs(predicted_freight - freight_value)) AS mean_absolute_error"),
            avg(F.abs(col("freight_value") - lit(median))).alias("error_of_median"),
        )

    scored = predictions.select(ROW_NO, "freight_value", "predicted_freight")
    return publish_model(TableStore(spark, target), "freight", scored, evaluate, model)


def _items(extracts: Extracts, hold_out_from: date) -> DataFrame:
    orders = extracts.first_rows(
        "raw_orders", "order_id", "customer_id", PURCHASED
    ).filter(isnotnull(PURCHASED))
    orders_with_split = orders.select(
        "order_id", "customer_id", (day_of(PURCHASED) < hold_out_from).alias("training")
    )
    products = extracts.first_rows(
        "raw_products", "product_id", *PRODUCT_SIZE_COLUMNS
    ).selectExpr(
        "product_id",
        "weight_g / 1000 AS kg",
        "length_cm * height_cm * width_cm / 1000 AS litres",
    )
    items = lookup(
        extracts["raw_order_items"].filter("freight_value > 0"),
        orders_with_split,
        "order_id",
    )
    return with_route(
        lookup(items, products, "product_id", "left"), extracts
    ).selectExpr(
        *(
            ROW_NO,
            "freight_value",
            "training",
            "seller_state = customer_state AS same_state",
            "km",
        ),
        *(
            f"IF({name} > 0, {name}, NULL) AS {name}"
            for name in ("kg", "litres", "price")
        ),
    )
