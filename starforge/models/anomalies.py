"""Rank orders by anomaly score so that the top outliers can be reviewed before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, percentile_approx

from starforge.operators.columns import union_by_name
from starforge.operators.lookups import lookup
from starforge.operators.numbering import add_surrogate_key
from starforge.plans.star import Star, open_star
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings


def _size(amount: str) -> str:
    """Return SQL that log-transforms an amount. Negative amounts are clamped to zero to avoid extreme ratios."""
    return f"log1p(IF({amount} < 0, 0, {amount}))"


# Each signal's SQL expression and minimum scale. The floor is needed because several signals are nearly constant.
SIGNALS = {
    "price_for_product": ("price_gap", 0.25),
    "bill": (_size("bill"), 0.25),
    "paid": (_size("paid"), 0.25),
    "freight_share": (f"{_size('freight')} - {_size('goods')}", 0.25),
    "paid_against_bill": (f"{_size('coalesce(paid, 0)')} - {_size('bill')}", 0.5),
    "missing_items": ("items = 0", 0.5),
    "item_count": ("ln(nullif(items, 0))", 0.5),
    "payment_count": ("ln(nullif(payments, 0))", 0.5),
    "installments": (_size("installments"), 0.5),
    "delay": ("delay_days", 3.0),
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def order_anomaly_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and rank every order in the item and payment fact tables, and report its most anomalous signal.

    Each signal is converted to a robust z-score using its median and IQR, so outliers do not distort the
    scale. The anomaly score is the Euclidean norm of the z-scores.
    """
    signal_exprs = [f"double({expr}) AS {name}" for name, (expr, _) in SIGNALS.items()]
    signals_df = materialize(
        _order_measures(open_star(spark, source, settings)).selectExpr(
            "order_id", *signal_exprs
        )
    )
    quartiles = signals_df.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in SIGNALS)
    ).first()

    def build_z_score_sql(name: str) -> str:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _IQR_PER_STDDEV, SIGNALS[name][1])
        return f"coalesce(abs({name} - {median}D) / {scale}D, 0) AS {name}"

    signal_structs = ", ".join(
        f"struct({name} AS size, '{name}' AS signal)" for name in SIGNALS
    )
    scored_df = signals_df.selectExpr(
        "order_id", *map(build_z_score_sql, SIGNALS)
    ).selectExpr(
        "order_id",
        f"sqrt({' + '.join(f'{name} * {name}' for name in SIGNALS)}) AS score",
        f"greatest({signal_structs}).signal AS main_signal",
        f"greatest({signal_structs}).size AS main_deviation",
    )
    return add_surrogate_key(scored_df, "place", [desc("score"), "order_id"])


def _order_measures(star: Star) -> DataFrame:
    item_cols = ["order_id", "product_sk", "price_brl", "freight_value", "delay_days"]
    items_df = materialize(star.nominal_items().select(item_cols))
    median_prices_df = items_df.groupBy("product_sk").agg(
        percentile_approx("price_brl", 0.5, 100).alias("usual_price")
    )
    payments_df = star["fact_payment"].selectExpr(
        "order_id", "value_brl", "installments", "1 AS payment"
    )
    return (
        union_by_name([lookup(items_df, median_prices_df, "product_sk"), payments_df])
        .groupBy("order_id")
        .agg(
            F.expr(
                f"max(abs({_size('price_brl')} - {_size('usual_price')})) AS price_gap"
            ),
            F.sum("price_brl").alias("goods"),
            F.sum("freight_value").alias("freight"),
            F.expr(
                "sum(coalesce(price_brl + freight_value, price_brl, freight_value)) AS bill"
            ),
            F.sum("value_brl").alias("paid"),
            count("product_sk").alias("items"),
            count("payment").alias("payments"),
            F.max("installments").alias("installments"),
            F.max("delay_days").alias("delay_days"),
        )
    )
