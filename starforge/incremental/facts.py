"""Append to, update and reload stored fact tables.

Fact tables that receive updates are partitioned by purchase month, and an update rewrites only the affected
partitions. Each job first builds and stores any tables it needs that are missing from the target.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from starforge.functions.delivery import delivery_measures
from starforge.functions.money import total
from starforge.incremental.deliveries import (
    assign_next_keys,
    align_schema,
    split_in_half,
    merge_with_retries,
    filter_new_rows,
)
from starforge.operators.columns import union_by_name
from starforge.operators.dedup import dedup_rows, keep_last
from starforge.operators.lookups import lookup
from starforge.plans.facts import (
    PAYMENT_COLUMNS,
    PAYMENT_ORDER,
    match_payments,
    normalize_payments,
)
from starforge.schema import DIMENSIONS, table_specs
from starforge.session import materialize
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change, TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import DELIVERED, ESTIMATED, ROW_NO
from starforge.sources.order_files import RECENCY, accepted_records, judge_records
from starforge.warehouse.rates import (
    CONVERTED_COLUMNS,
    REVISED_RATES_TABLE,
    find_rate_changes,
    restate,
)
from starforge.warehouse.tables import (
    store_missing_facts,
    update_dimensions,
    working_store,
)

ITEM_FACT_TABLE = "fact_order_item"
PAYMENT_FACT_TABLE = "fact_payment"
STATUS_DIM_TABLE = "dim_order_status"
DELIVERY_STATES_TABLE = "delivery_states"


def fact_payment_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the payment fact table incrementally in two batches, continuing its surrogate key sequence.

    The stored dimensions are updated first. Unmatched payments are retried on the next run.
    `delivery` holds each row's batch number, and is null for rows written by other jobs.
    """
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    spec = table_specs()[PAYMENT_FACT_TABLE]
    star = update_dimensions(store, extracts, settings, *spec.foreign_keys)
    merge_fn = partial(append_payments, headers=materialize(star.payment_headers()))
    fact_df = merge_with_retries(
        store,
        PAYMENT_FACT_TABLE,
        split_in_half(extracts.continuing("raw_payments")),
        merge_fn,
    )
    return fact_df.select(*spec.columns, "delivery")


def append_payments(
    change: Change, payments: DataFrame, delivery: int, headers: DataFrame
) -> DataFrame:
    """Append a batch's new fact rows with the next surrogate keys, and return the unmatched payments."""
    matched = match_payments(dedup_rows(normalize_payments(payments), ROW_NO), headers)
    new_rows = filter_new_rows(
        change.store, PAYMENT_FACT_TABLE, matched, PAYMENT_COLUMNS
    )
    with_keys = assign_next_keys(
        change.store,
        PAYMENT_FACT_TABLE,
        new_rows,
        "payment_sk",
        PAYMENT_ORDER,
        "bigint",
    )
    inserts = with_keys.select(
        "payment_sk", *PAYMENT_COLUMNS, lit(delivery).alias("delivery")
    )
    change.append(PAYMENT_FACT_TABLE, align_schema(change, PAYMENT_FACT_TABLE, inserts))
    return lookup(
        payments, headers.select("order_id").distinct(), "order_id", "left_anti"
    )


def fact_delivery_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the item fact table from the order files, and return each item's delivery state with a `changed` flag."""
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    store_missing_facts(store, extracts, settings, ITEM_FACT_TABLE)
    changed = merge_deliveries(
        store, accepted_records(judge_records(extracts["order_files"])), settings
    )
    flagged = store.read(ITEM_FACT_TABLE).join(
        changed.selectExpr("order_item_sk", "true AS changed"), "order_item_sk", "left"
    )
    return lookup(
        flagged.fillna(False, "changed"), store.read(STATUS_DIM_TABLE), "status_sk"
    ).select(
        "order_item_sk",
        "order_id",
        "status",
        "delay_days",
        "is_late",
        "is_delivered",
        "changed",
    )


def merge_deliveries(
    store: TableStore, records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update item status and delay from each order's latest record, and return the changed rows.

    The latest record is persisted so that a late-arriving file in a later run cannot overwrite newer state.
    """
    items = store.read(ITEM_FACT_TABLE)
    statuses = store.read(STATUS_DIM_TABLE)
    measures = delivery_measures(settings.delivered_status)
    states = records.select(
        "order_id", "order_status", DELIVERED, ESTIMATED, *RECENCY
    ).dropna(subset="order_status")
    states = materialize(keep_last(states, ["order_id"], *RECENCY))
    if DELIVERY_STATES_TABLE in store:
        existing = store.read(DELIVERY_STATES_TABLE).join(
            states, "order_id", "left_semi"
        )
        states = materialize(
            keep_last(states.unionByName(existing), ["order_id"], *RECENCY)
        )
    latest = states.select(
        "order_id",
        expr("order_status AS status"),
        *(value.alias(f"new_{name}") for name, value in measures.items()),
    )
    updates = lookup(
        latest, statuses.selectExpr("status", "status_sk AS known_sk"), "status", "left"
    )
    change_condition = "status_sk IS DISTINCT FROM known_sk OR delay_days IS DISTINCT FROM new_delay_days"
    changed = materialize(lookup(items, updates, "order_id").filter(change_condition))

    missing_statuses = changed.filter("known_sk IS NULL").select("status").distinct()
    new_statuses = assign_next_keys(
        store,
        STATUS_DIM_TABLE,
        missing_statuses,
        "status_sk",
        ["status"],
        settings.key_type,
    )
    with_keys = lookup(
        changed.drop("status_sk"), statuses.unionByName(new_statuses), "status"
    )
    with store.change() as change:
        change.upsert(DELIVERY_STATES_TABLE, states, ["order_id"])
        change.append(STATUS_DIM_TABLE, new_statuses)
        change.upsert(
            ITEM_FACT_TABLE,
            with_keys.withColumns({name: col(f"new_{name}") for name in measures}),
            ["order_item_sk"],
        )
    return changed


def fact_month_reload(
    spark: SparkSession,
    source: str,
    target: str,
    month: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reload one purchase month of the item fact table, and return totals for every month.

    Surrogate keys and imputed price indexes depend on all earlier rows, so the whole table is recomputed.
    Only the selected month is written. Its keys are consistent with other months if the extracts are unchanged.
    """
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    store_missing_facts(store, extracts, settings, ITEM_FACT_TABLE)
    star = update_dimensions(
        store, extracts, settings, *(name for name in DIMENSIONS if name in store)
    )
    if not store.tables[ITEM_FACT_TABLE].partition_by:
        store.save(
            ITEM_FACT_TABLE, star.attach_month(store.read(ITEM_FACT_TABLE)), ["month"]
        )
    return reload_month(store, star.attach_month(star[ITEM_FACT_TABLE]), month)


def reload_month(store: TableStore, items: DataFrame, month: date) -> DataFrame:
    """Overwrite one month partition of the item fact table from `items`, leaving other partitions untouched."""
    month = month.replace(day=1)
    with store.change() as change:
        change.replace_partitions(
            ITEM_FACT_TABLE, align_schema(change, ITEM_FACT_TABLE, items), [month]
        )
    return (
        store.read(ITEM_FACT_TABLE)
        .groupBy("month")
        .agg(
            count("*").alias("items"),
            expr("sum(CAST(order_item_sk AS decimal(28,0))) AS key_sum"),
            total("price_brl").alias("revenue_brl"),
            (col("month") == month).alias("reloaded"),
        )
    )


def fx_restatement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restate the stored PLN amounts using each day's latest exchange rate, and return the affected rows."""
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    store_missing_facts(store, extracts, settings, *CONVERTED_COLUMNS)
    with store.change() as change:
        change.marks[REVISED_RATES_TABLE] = True
        affected = restate(change, find_rate_changes(change, extracts, settings))
    return union_by_name(
        affected[fact].selectExpr(
            *(f"'{fact}' AS fact", f"{table_specs()[fact].key} AS sk"),
            *("date", "old_rate", "new_rate", "old_pln", f"{pln_col} AS new_pln"),
        )
        for fact, (_, pln_col) in CONVERTED_COLUMNS.items()
    )
