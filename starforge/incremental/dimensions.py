"""Update dimensions incrementally while preserving the surrogate keys that facts reference.

Each job splits the extract in `source` into batches and merges them into the store at `target`. When
rerun on a later extract, it merges only the rows past the high-water mark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit, max_by, struct

from starforge.incremental.deliveries import (
    assign_next_keys,
    align_schema,
    split_in_half,
    split_evenly,
    merge_in_order,
    filter_new_rows,
)
from starforge.operators.columns import prepend_labels, union_by_name
from starforge.operators.dedup import dedup_rows
from starforge.operators.lookups import ADDRESS, lookup
from starforge.operators.sequences import add_neighbours, find_hot_keys
from starforge.parallel import run_concurrently
from starforge.plans.dimensions import addresses, translate_category
from starforge.quality.audits import REFERRING_EXTRACTS
from starforge.schema import DIMENSION_KEYS, NATURAL_IDS, table_specs
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PRODUCT_SIZE_COLUMNS, ROW_NO
from starforge.warehouse.tables import update_dimensions, working_store

_PRODUCT_ATTRIBUTES = ["category", *PRODUCT_SIZE_COLUMNS]


def dim_customer_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the customer dimension incrementally in two batches.

    `delivery` holds each row's batch number, and is null for rows written by other jobs.
    """
    batches = split_in_half(Extracts(spark, source).continuing("raw_customers"))
    merge_fn = partial(append_customers, key_type=settings.key_type)
    dim_df = merge_in_order(
        working_store(spark, target), "dim_customer", batches, merge_fn
    )
    return dim_df.select(*table_specs()["dim_customer"].columns, "delivery")


def append_customers(
    change: Change, customers: DataFrame, delivery: int, key_type: str = "int"
) -> None:
    """Append new customer addresses, assigning the next surrogate keys."""
    store, table = change.store, "dim_customer"
    deduped = dedup_rows(addresses(customers, "customer_id"), ROW_NO)
    new_rows = filter_new_rows(store, table, deduped, ["customer_id", *ADDRESS])
    with_keys = assign_next_keys(
        store, table, new_rows, "customer_sk", [ROW_NO], key_type
    )
    change.append(
        table,
        align_schema(
            change, table, with_keys.drop(ROW_NO).withColumn("delivery", lit(delivery))
        ),
    )


def dim_customer_history(
    spark: SparkSession, source: str, target: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain customer address history (SCD Type 2), with each numbered version valid for a `row_no` range."""
    batches = split_evenly(
        Extracts(spark, source).continuing("raw_customers"), deliveries
    )
    return merge_in_order(
        working_store(spark, target), "dim_customer_history", batches, extend_history
    )


def extend_history(change: Change, customers: DataFrame, _delivery: int) -> None:
    """Expire the versions that a batch supersedes and insert the new ones."""
    table = "dim_customer_history"
    natural_key = "customer_id"
    timeline = customers.filter(isnotnull(natural_key)).selectExpr(
        natural_key, *ADDRESS, f"{ROW_NO} AS valid_from"
    )
    hot_keys = find_hot_keys(timeline, natural_key)
    current = (
        change.store.read(table).filter("is_current") if table in change.store else None
    )
    if current is not None:
        current = materialize(
            current.join(
                timeline.select(natural_key).distinct(), natural_key, "left_semi"
            )
        )
        timeline = timeline.unionByName(current.select(timeline.columns))

    with_previous = add_neighbours(
        timeline.withColumn("address", struct(*ADDRESS)),
        natural_key,
        "valid_from",
        "address",
        hot_keys,
    )
    address_changes = with_previous.filter("previous IS DISTINCT FROM address").select(
        timeline.columns
    )
    versions = add_neighbours(
        address_changes, natural_key, "valid_from", "valid_from", hot_keys
    )
    if current is not None:
        with_current_version = lookup(
            versions, current.select(natural_key, "version"), natural_key, "left"
        )
        versions = with_current_version.withColumn(
            "place", expr("place + coalesce(version, 1) - 1")
        )
    upserts = versions.selectExpr(
        natural_key,
        "int(place) AS version",
        *ADDRESS,
        "valid_from",
        "following AS valid_to",
        "following IS NULL AS is_current",
    )
    change.upsert(table, upserts, [natural_key, "version"])


def dim_product_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = 2,
) -> DataFrame:
    """Maintain one current row per product (SCD Type 1), with a stable surrogate key and a change count."""
    extracts = Extracts(spark, source).open("raw_products", "category_translation")
    merge_fn = partial(
        upsert_products,
        translation=extracts["category_translation"],
        key_type=settings.key_type,
    )
    batches = split_evenly(extracts.continuing("raw_products"), deliveries)
    return merge_in_order(
        working_store(spark, target), "dim_product_current", batches, merge_fn
    ).drop(ROW_NO)


def upsert_products(
    change: Change,
    products: DataFrame,
    _delivery: int,
    translation: DataFrame,
    key_type: str = "int",
) -> None:
    """Overwrite the attributes of existing products and insert new ones with the next surrogate keys."""
    store = change.store
    table = "dim_product_current"
    natural_key = "product_id"
    timeline = products.filter(isnotnull(natural_key)).selectExpr(
        *(
            natural_key,
            ROW_NO,
            "product_category_name AS category",
            *PRODUCT_SIZE_COLUMNS,
        ),
        f"CAST(NULL AS {key_type}) AS product_sk",
        "0L AS changes",
    )
    hot_keys = find_hot_keys(timeline, natural_key)
    if table in store:
        existing = store.read(table).join(
            timeline.select(natural_key).distinct(), natural_key, "left_semi"
        )
        timeline = timeline.unionByName(existing.select(timeline.columns))

    states = timeline.withColumn("state", struct(*_PRODUCT_ATTRIBUTES))
    with_previous = add_neighbours(states, natural_key, ROW_NO, "state", hot_keys)
    latest = materialize(
        with_previous.groupBy(natural_key).agg(
            F.max("product_sk").alias("product_sk"),
            max_by("state", ROW_NO).alias("state"),
            expr("sum(changes) + count_if(previous != state) AS changes"),
            F.min(ROW_NO).alias("first_row_no"),
            F.max(ROW_NO).alias(ROW_NO),
        )
    )
    new_products = latest.filter("product_sk IS NULL").drop("product_sk")
    with_keys = assign_next_keys(
        store, table, new_products, "product_sk", ["first_row_no"], key_type
    )
    upserts = with_keys.unionByName(latest.filter("product_sk IS NOT NULL")).select(
        "*", "state.*"
    )
    columns = [
        "product_sk",
        natural_key,
        "category",
        "category_en",
        *PRODUCT_SIZE_COLUMNS,
        "changes",
        ROW_NO,
    ]
    change.upsert(
        table, translate_category(upserts, translation).select(columns), [natural_key]
    )


def inferred_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add inferred members for customers, products and sellers referenced by orders but missing from their extracts.

    Placeholder rows are appended to the stored dimensions with `inferred` set, and logged in `inferred_members`.
    """
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    update_dimensions(store, extracts, settings, *NATURAL_IDS)
    with store.change() as change:

        def add_inferred_members(table: str) -> DataFrame:
            dim_df = store.read(table)
            natural_key = NATURAL_IDS[table]
            surrogate_key = DIMENSION_KEYS[table]
            referenced_ids = (
                extracts.read(REFERRING_EXTRACTS[table], natural_key, ROW_NO)
                .dropna()
                .groupBy(natural_key)
                .agg(
                    count("*").alias("referring_rows"),
                    F.min(ROW_NO).alias("first_row_no"),
                )
            )
            missing_ids = referenced_ids.join(
                dim_df.select(natural_key).distinct(), natural_key, "left_anti"
            )
            members = assign_next_keys(
                store,
                table,
                missing_ids,
                surrogate_key,
                ["first_row_no"],
                settings.key_type,
            )
            change.append(
                table,
                align_schema(
                    change,
                    table,
                    members.selectExpr(surrogate_key, natural_key, "true AS inferred"),
                ),
            )
            audit_df = members.selectExpr(
                f"{natural_key} AS natural_id",
                f"{surrogate_key} AS sk",
                "referring_rows",
                "first_row_no",
            )
            return prepend_labels(audit_df, dimension=table)

        change.append(
            "inferred_members",
            union_by_name(
                run_concurrently(spark, add_inferred_members, NATURAL_IDS).values()
            ),
        )
    return store.read("inferred_members")
