"""Recommend products that a customer has not bought yet.

Customers tend to buy from the same categories again. Purchase probability is modelled as the customer's
category affinity times the product's share of that category, where affinity is the customer's purchase
history smoothed with a market-wide prior. The best products under this model are always among the top
unpurchased ones in the overall best-seller ranking or in those of the customer's categories, so only
these candidates are scored. This avoids both product-product and customer-product cross joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from starforge.functions.calendar import day_of
from starforge.models.training import HOLD_OUT_FROM, publish_model
from starforge.operators.columns import prepend_labels, union_by_name
from starforge.operators.lookups import lookup
from starforge.operators.numbering import add_surrogate_key
from starforge.session import materialize, materialize_as_parquet
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED

# Weight of the market-wide prior, as an equivalent number of the customer's own purchases.
MARKET_WEIGHT = 4

_MARKET = "market"


def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    hold_out_from: date = HOLD_OUT_FROM,
    top_k: int = 5,
) -> DataFrame:
    """Publish the `top_k` unpurchased products per customer, with hit counts against a best-seller baseline."""
    extracts = Extracts(spark, source).open(
        "raw_orders", "raw_order_items", "raw_products"
    )
    purchases = materialize(_purchases(extracts, hold_out_from))
    train_df = purchases.filter("training").drop("training")
    rankings = materialize(_rank_best_sellers(train_df, extracts))
    candidates = _top_unpurchased_products(train_df, rankings, top_k)

    # A candidate that comes only from the overall ranking is either outside the customer's categories or
    # outranked by `top_k` others in its category, so omitting its category term does not change the result.
    affinity_expr = f"max(IF(list = '{_MARKET}', 0, owned * share))"
    scores = (
        candidates.repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(expr(f"{affinity_expr} + {MARKET_WEIGHT} * max(market_share) AS score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    ranked = scores.select("customer_id", rank.alias("place"), "product_id", "score")

    def count_hits(recommendations: DataFrame) -> DataFrame:
        test_df = purchases.filter("NOT training").drop("training")
        buyers = purchases.groupBy("customer_id").agg(
            expr("min(training) != max(training) AS came_back")
        )
        metric_dfs = {
            "returning_customers": buyers.filter("came_back"),
            "hits": recommendations.join(test_df, test_df.columns),
            "best_seller_hits": candidates.filter(col("list") == _MARKET).join(
                test_df, test_df.columns
            ),
        }
        customers = union_by_name(
            prepend_labels(df.select("customer_id"), kind=name)
            for name, df in metric_dfs.items()
        ).distinct()
        return customers.selectExpr(
            *(f"count_if(kind = '{name}') AS {name}" for name in metric_dfs)
        )

    return publish_model(
        TableStore(spark, target),
        "recommendations",
        ranked.filter(col("place") <= top_k),
        count_hits,
    )


def _purchases(extracts: Extracts, hold_out_from: date) -> DataFrame:
    orders = extracts.first_rows("raw_orders", "order_id", "customer_id", PURCHASED)
    order_lines = lookup(
        extracts.read("raw_order_items", "order_id", "product_id").distinct(),
        orders,
        "order_id",
    )
    is_training = (day_of(PURCHASED) < hold_out_from).alias("training")
    return (
        order_lines.select("customer_id", "product_id", is_training).dropna().distinct()
    )


def _rank_best_sellers(purchases: DataFrame, extracts: Extracts) -> DataFrame:
    """Compute each purchased product's `rank` and `share` of buyers, both overall and within its category."""
    categories = extracts.first_rows(
        "raw_products", "product_id", "product_category_name"
    )
    products = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(categories, "product_id", "left")
    )
    category_key = "'category ' || coalesce(lower(trim(product_category_name)), '')"
    entries = products.selectExpr(
        "product_id", "buyers", f"explode(array('{_MARKET}', {category_key})) AS list"
    )
    numbered = add_surrogate_key(
        entries, "place", ["list", desc("buyers"), "product_id"]
    )
    ranking_stats = numbered.groupBy("list").agg(
        F.min("place").alias("start"), F.sum("buyers").alias("all_buyers")
    )
    return lookup(numbered, ranking_stats, "list").select(
        *("list", "product_id"),
        expr("place - start + 1 AS rank"),
        expr("buyers / all_buyers AS share"),
        (col("buyers") / purchases.agg(count("*")).scalar()).alias("market_share"),
    )


def _top_unpurchased_products(
    purchases: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` unpurchased products from each ranking that a customer has bought from.

    These are usually the first `top_k` ranks. If the customer has bought any of those, the candidates are at
    the top or just after a purchased product, and only purchases in the first `owned` + `top_k` ranks matter.
    """
    group_keys = ["customer_id", "list"]
    purchased_ranks = materialize(
        lookup(
            purchases, rankings.select("product_id", "list", "rank"), "product_id"
        ).drop("product_id")
    )
    purchase_stats = materialize(
        purchased_ranks.groupBy(*group_keys).agg(
            count("*").alias("owned"), F.min("rank").alias("highest")
        )
    )
    no_overlap = purchase_stats.filter(f"highest > {top_k}")
    has_overlap = purchase_stats.filter(f"highest <= {top_k}")

    excluded_ranks = lookup(purchased_ranks, has_overlap, group_keys).filter(
        f"rank <= owned + {top_k}"
    )
    candidate_ranks = union_by_name(
        [has_overlap.withColumn("rank", lit(0)), excluded_ranks]
    ).selectExpr(
        *group_keys,
        "owned",
        f"posexplode(sequence(rank, rank + {top_k})) AS (behind, rank)",
    )
    unpurchased_ranks = (
        candidate_ranks.groupBy(*group_keys, "owned", "rank")
        .agg(F.min("behind").alias("behind"))
        .filter("behind > 0")
    )
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("rank"))
    adjusted_candidates = materialize(
        lookup(
            unpurchased_ranks.withColumn("turn", row_number).filter(f"turn <= {top_k}"),
            rankings,
            ["list", "rank"],
        )
    )
    default_candidates = lookup(
        no_overlap, materialize_as_parquet(rankings.filter(f"rank <= {top_k}")), "list"
    )
    return union_by_name([default_candidates, adjusted_candidates]).select(
        *group_keys, "owned", "product_id", "share", "market_share"
    )
