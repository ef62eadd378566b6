"""Data quality audits for the source extracts and the tables built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from starforge.functions.money import cents, cents_to_decimal, total_cents
from starforge.operators.columns import prepend_labels, union_by_name
from starforge.operators.lookups import lookup
from starforge.plans.facts import normalize_payments
from starforge.plans.star import build_star, draft_star, open_star
from starforge.schema import NATURAL_IDS
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    RAW_EXTRACTS,
    ROW_NO,
)

# Foreign key relationships as (child table, parent table, join key).
RELATIONS = (
    ("raw_order_items", "raw_orders", "order_id"),
    ("raw_payments", "raw_orders", "order_id"),
    ("raw_reviews", "raw_orders", "order_id"),
    ("raw_orders", "raw_customers", "customer_id"),
    ("raw_order_items", "raw_products", "product_id"),
    ("raw_order_items", "raw_sellers", "seller_id"),
    ("raw_customers", "raw_geolocation", "zip"),
    ("raw_sellers", "raw_geolocation", "zip"),
    ("raw_products", "category_translation", "product_category_name"),
)
# The extract that references each dimension's natural key.
REFERRING_EXTRACTS = {
    "dim_customer": "raw_orders",
    "dim_product": "raw_order_items",
    "dim_seller": "raw_order_items",
}


def source_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Check referential integrity between extracts, counting orphan child rows and unreferenced parent keys."""
    extracts = Extracts(spark, source).open(*RAW_EXTRACTS, "category_translation")

    def check_relation(child: str, parent: str, join_key: str) -> DataFrame:
        child_keys = extracts.read(child, join_key).selectExpr(
            f"{join_key} AS key", "true AS is_child"
        )
        parent_keys = extracts.read(parent, join_key).selectExpr(
            f"{join_key} AS key", "false AS is_child"
        )
        key_stats = (
            child_keys.union(parent_keys)
            .groupBy("key")
            .agg(
                expr("count_if(is_child) AS children"),
                expr("bool_and(is_child) AND key IS NOT NULL AS orphan"),
            )
        )
        counts = key_stats.selectExpr(
            "coalesce(sum(children), 0) AS child_rows",
            "coalesce(sum(children) FILTER (WHERE key IS NULL), 0) AS null_rows",
            "coalesce(sum(children) FILTER (WHERE orphan), 0) AS orphan_rows",
            "count_if(orphan) AS orphan_keys",
            "count_if(children = 0 AND key IS NOT NULL) AS unused_keys",
        )
        return prepend_labels(counts, child_table=child, parent_table=parent)

    return union_by_name(check_relation(*relation) for relation in RELATIONS)


def dimension_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List natural keys with multiple dimension rows, which fan out fact joins, and the attributes that differ."""
    star = build_star(spark, source, settings)

    def find_conflicts(name: str, table: DataFrame) -> DataFrame:
        surrogate_key, natural_id, *attributes = table.columns
        differing_columns_sql = ", ".join(
            f"IF(min({column}) != max({column}) OR count({column}) NOT IN (0, count(*)), '{column}', NULL)"
            for column in sorted(attributes)
        )
        key_stats = (
            table.filter(isnotnull(natural_id))
            .groupBy(natural_id)
            .agg(
                count("*").alias("versions"),
                F.min(surrogate_key).alias("first_sk"),
                F.max(surrogate_key).alias("last_sk"),
                expr(f"concat_ws(',', {differing_columns_sql}) AS differing"),
            )
        )
        reference_counts = (
            star.extracts.read(REFERRING_EXTRACTS[name], natural_id)
            .groupBy(natural_id)
            .count()
        )
        conflicts = (
            key_stats.filter("versions > 1")
            .join(reference_counts, natural_id, "left")
            .fillna(0, "count")
        )
        return prepend_labels(
            conflicts.withColumnsRenamed(
                {natural_id: "natural_id", "count": "referring_rows"}
            ),
            dimension=name,
        )

    return union_by_name(
        find_conflicts(name, table) for name, table in star.tables(*NATURAL_IDS).items()
    )


def payment_distortion(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List orders whose total in the payment fact is affected by deduplication or join fan-out.

    An order's fact row count is its distinct payments times its headers, so the fact itself is not built.
    """
    star = draft_star(spark, source, settings)
    payments = normalize_payments(star.extracts["raw_payments"]).drop(ROW_NO)
    distinct_payments = payments.groupBy(*payments.columns).agg(
        count("*").alias("copies")
    )
    order_totals = (
        distinct_payments.withColumn("cents", coalesce(cents("value_brl"), lit(0)))
        .groupBy("order_id")
        .agg(
            expr("sum(copies) AS source_rows"),
            expr("count(*) AS distinct_rows"),
            expr("sum(copies * cents) AS source_cents"),
            expr("sum(cents) AS distinct_cents"),
        )
    )
    header_counts = (
        star.payment_headers().groupBy("order_id").agg(count("*").alias("headers"))
    )
    return (
        order_totals.join(header_counts, "order_id")
        .filter("source_rows > distinct_rows OR headers > 1")
        .select(
            "order_id",
            "source_rows",
            expr("distinct_rows * headers AS fact_rows"),
            expr("source_rows - distinct_rows AS merged_rows"),
            expr("distinct_rows * (headers - 1) AS added_rows"),
            cents_to_decimal("source_cents").alias("source_brl"),
            cents_to_decimal(expr("distinct_cents * headers")).alias("fact_brl"),
        )
    )


def order_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List orders whose payments differ from item prices plus freight, or that appear in only one of the two facts."""
    star = open_star(spark, source, settings)
    billed_cents = total_cents("price_brl") + total_cents("freight_value")
    billed_totals = (
        star.nominal_items().groupBy("order_id").agg(billed_cents.alias("billed"))
    )
    paid_totals = (
        star["fact_payment"]
        .groupBy("order_id")
        .agg(total_cents("value_brl").alias("paid"))
    )
    mismatch_type_sql = """CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
                      WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS verdict"""
    return (
        billed_totals.join(paid_totals, "order_id", "full")
        .filter("billed IS DISTINCT FROM paid")
        .select(
            "order_id",
            cents_to_decimal("billed").alias("billed_brl"),
            cents_to_decimal("paid").alias("paid_brl"),
            cents_to_decimal(expr("paid - billed")).alias("difference"),
            expr(mismatch_type_sql),
        )
    )


def order_timeline_checks(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find order rows with inconsistent status and timestamps, returning one row per rule violation."""
    extracts = Extracts(spark, source)
    reviews = extracts.read("raw_reviews", "order_id", "review_creation_date")
    first_reviews = reviews.groupBy("order_id").agg(
        F.min(to_date("review_creation_date")).alias("first_review")
    )
    is_delivered = col("order_status").eqNullSafe(settings.delivered_status)
    rules = {
        "no_purchase_time": isnull(PURCHASED),
        "delivered_without_time": is_delivered & isnull(DELIVERED),
        "time_without_delivered": ~is_delivered & isnotnull(DELIVERED),
        "delivered_before_purchase": col(DELIVERED) < col(PURCHASED),
        "estimate_before_purchase": to_date(ESTIMATED) < to_date(PURCHASED),
        "review_before_purchase": col("first_review") < to_date(PURCHASED),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    orders = lookup(extracts["raw_orders"], first_reviews, "order_id", "left")
    return orders.select(ROW_NO, violated_rule.alias("rule"), "order_id").filter(
        "rule IS NOT NULL"
    )
