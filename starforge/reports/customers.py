"""Customer reports: cohort retention, RFM scores, identity resolution and distinct buyer counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    xxhash64,
)

from starforge.functions.calendar import month_number, month_start
from starforge.functions.money import cents_to_decimal, total_cents
from starforge.operators.components import connected_components
from starforge.operators.lookups import lookup
from starforge.operators.numbering import count_before
from starforge.plans.star import open_star
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED

# Sketches of 2**14 registers take 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, counting each person once across their accounts."""
    extracts = Extracts(spark, source).open("raw_orders", "raw_customers")
    orders = extracts.first_rows("raw_orders", "order_id", "customer_id", PURCHASED)
    accounts = extracts.first_rows("raw_customers", "customer_id", "customer_unique_id")
    purchases = lookup(orders, accounts, "customer_id").select(
        "customer_unique_id", month_start(PURCHASED).alias("month")
    )
    # Pre-aggregate to one row per person and month, regardless of how many orders they placed.
    monthly_activity = purchases.dropna().groupBy("customer_unique_id", "month").count()
    with_cohort = monthly_activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_unique_id"))
    )
    cohort_counts = with_cohort.groupBy(
        "cohort", (month_number("month") - month_number("cohort")).alias("months_since")
    ).agg(count("*").alias("people"), F.sum("count").alias("orders"))
    cohort_size = first("people").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohort_counts.withColumn("retention", col("people") / cohort_size)


def customer_rfm(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and inflation-adjusted spend. Ties get the same score.

    A single sort of the distinct values finds the quintile boundaries. Customers are then scored by
    comparison with those twelve thresholds.
    """
    star = open_star(spark, source, settings)
    items = star.attach(
        star.attach(star["fact_order_item"], "dim_customer", "customer_id"),
        "dim_date",
        "date",
    )
    customers = materialize(
        items.groupBy("customer_id").agg(
            expr("bigint(unix_date(max(date))) AS last_day"),
            count_distinct("order_id").alias("orders"),
            total_cents("price_brl_real").alias("spend"),
        )
    )
    num_customers, latest_day = customers.agg(count("*"), F.max("last_day")).first()
    measures = {"r_score": "last_day", "f_score": "orders", "m_score": "spend"}
    measure_values = customers.select(posexplode(array(*measures.values()))).selectExpr(
        "struct(pos, col) AS value"
    )
    # Each measure has `num_customers` values, so the modulo gives the number of lower values within that measure.
    ranked = count_before(measure_values, "value", "before")
    quintiles = ranked.selectExpr(
        "value.*", f"5 * (before % {num_customers}) DIV {num_customers} AS fifth"
    )
    thresholds = (
        quintiles.groupBy("pos", "fifth").agg(F.min("col")).collect()
        if num_customers
        else []
    )

    def build_score_expr(measure_index: int, column: str) -> str:
        candidate_scores = [
            f"IF({column} >= {lower_bound}, {quintile + 1}, 1)"
            for pos, quintile, lower_bound in thresholds
            if pos == measure_index
        ]
        return f"array_max(array({', '.join(['1', *candidate_scores])}))"

    return customers.select(
        "customer_id",
        (lit(latest_day) - col("last_day")).cast("int").alias("recency_days"),
        "orders",
        cents_to_decimal("spend").alias("spend_real"),
        *(
            expr(build_score_expr(index, column)).alias(name)
            for index, (name, column) in enumerate(measures.items())
        ),
    )


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into connected components, linked transitively by shared person ids.

    Each account gets an edge only to its person's lowest account id (the anchor), so the edge count stays
    linear rather than quadratic when many accounts share a placeholder id.
    """
    id_pairs = (
        Extracts(spark, source)
        .read("raw_customers", "customer_id", "customer_unique_id")
        .toDF("node", "person")
    )
    id_pairs = id_pairs.filter("node IS NOT NULL")
    anchors = id_pairs.groupBy("person").agg(F.min("node").alias("anchor"))
    edges = materialize(lookup(id_pairs.distinct(), anchors, "person", "left"))
    # Count each person id only at its anchor account, so it is counted once per group.
    accounts = edges.groupBy("node").agg(expr("count_if(anchor = node) AS persons"))
    with_component = accounts.join(
        connected_components(edges.select("node", "anchor")), "node", "left"
    )
    members = materialize(
        with_component.withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("accounts"),
        F.sum("persons").alias("person_ids"),
    )
    return lookup(members, groups, "component").selectExpr(
        "node AS customer_id", "group_id", "accounts", "person_ids"
    )


def approx_buyers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by storing a HyperLogLog sketch per state and month and merging them for subtotals."""
    extracts = Extracts(spark, source).open("raw_orders", "raw_customers")
    accounts = extracts.first_rows(
        "raw_customers", "customer_id", "customer_unique_id", "state"
    )
    purchases = lookup(
        extracts.read("raw_orders", "customer_id", PURCHASED), accounts, "customer_id"
    ).dropna()
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("customer_unique_id"), SKETCH_BITS)
    sketches = purchases.groupBy("state", month_start(PURCHASED).alias("month")).agg(
        sketch.alias("sketch")
    )
    stored_sketches = TableStore(spark, target).save("buyer_sketches", sketches)
    return stored_sketches.cube("state", "month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    )
