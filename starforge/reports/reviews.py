"""Review reports: scores by delivery delay, and response times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from starforge.operators.lookups import lookup
from starforge.operators.quantiles import exact_quantiles
from starforge.plans.star import open_star
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings


def review_score_by_delay(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate review scores by the maximum delivery delay across the reviewed order's items."""
    star = open_star(spark, source, settings)
    order_delays = (
        star.nominal_items()
        .groupBy("order_id")
        .agg(F.max("delay_days").alias("delay_days"))
    )
    return (
        lookup(star["fact_review"], order_delays, "order_id", "left")
        .groupBy("delay_days")
        .agg(
            count("*").alias("reviews"),
            *(
                expr(f"count_if(score = {score}) AS score_{score}")
                for score in range(1, 6)
            ),
            avg("score").alias("mean_score"),
        )
    )


def review_response_times(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile of response hours per month and score."""
    star = open_star(spark, source, settings)
    select_exprs = ["struct(month, score) AS cell", "review_sk", "response_hours"]
    reviews = materialize(
        star.attach_month(star["fact_review"]).selectExpr(*select_exprs)
    )
    reviews = reviews.withColumn(
        "hours", expr("IF(response_hours >= 0, response_hours, NULL)")
    )
    response_stats = reviews.groupBy("cell").agg(
        count("*").alias("reviews"),
        count("response_hours").alias("answered"),
        expr("count_if(response_hours < 0) AS negative"),
        avg("hours").alias("mean_hours"),
    )
    probabilities = {"median_hours": 0.5, "p95_hours": 0.95}
    quantiles = exact_quantiles(
        reviews, ["cell"], "hours", probabilities, tiebreak="review_sk"
    )
    return response_stats.join(quantiles, "cell", "left").select(
        "cell.*", *response_stats.columns[1:], *probabilities
    )
