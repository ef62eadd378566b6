"""Build and store individual tables without validation, using the wider build-time data types.

Each job reads the extracts in `source`, overwrites its table in the store at `target` and returns the
stored table. Without a target it writes to a new folder under `spark.checkpoint.dir`.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starforge.incremental.deliveries import reset_table
from starforge.parallel import run_concurrently
from starforge.plans import prices
from starforge.plans.star import BuiltStar, DraftStar
from starforge.schema import DIMENSIONS, FACTS, table_specs
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change, TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.rates import parse_fx_payloads, unreadable_payloads
from starforge.warehouse.members import extend_dimension, to_lookup_dimension
from starforge.warehouse.rates import REVISED_RATES_TABLE, find_rate_changes, restate

UNREADABLE_RESPONSES_TABLE = "fx_unreadable_answers"
# Marks a store as a validated warehouse, as after a full refresh.
VALIDATED = "validated"


def working_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open a store for unvalidated tables. Raises for a validated warehouse, as these writes skip validation."""
    store = TableStore(spark, target)
    if store.marks.get(VALIDATED):
        raise ValueError(
            f"{store.root} is a validated warehouse; only jobs that validate may change its tables"
        )
    return store


def store_table(
    spark: SparkSession, name: str, source: str, target: str | None, settings: Settings
) -> DataFrame:
    """Build and store one of the ten tables, overwriting any previous version."""
    store = working_store(spark, target)
    _build_and_store(store, Extracts(spark, source), settings, [name])
    if dependent_facts := [
        fact
        for fact in FACTS
        if fact in store and name in table_specs()[fact].foreign_keys
    ]:
        logging.getLogger(__name__).warning(
            "%s was rebuilt; if its keys changed, rebuild %s too", name, dependent_facts
        )
    return store.read(name)


def store_missing_facts(
    store: TableStore, extracts: Extracts, settings: Settings, *facts: str
) -> None:
    """Build and store any of the given facts that are missing, partitioned by month."""
    _build_and_store(
        store,
        extracts,
        settings,
        [name for name in facts if name not in store],
        by_month=True,
    )


def update_dimensions(
    store: TableStore, extracts: Extracts, settings: Settings, *names: str
) -> BuiltStar:
    """Update the given stored dimensions from the extracts, and return a star schema that uses their keys."""
    return _build_and_store(store, extracts, settings, [], updated=names)


def _build_and_store(
    store: TableStore,
    extracts: Extracts,
    settings: Settings,
    names: Sequence[str],
    updated: Sequence[str] = (),
    by_month: bool = False,
) -> BuiltStar:
    """Store tables and their referenced dimensions in one commit, so foreign keys resolve and no row is unmatched.

    Existing dimensions are extended with new rows and keep their keys. Missing dimensions are built.
    """
    specs = table_specs(settings.key_type)
    required_tables = {
        *updated,
        *(table for name in names for table in (name, *specs[name].foreign_keys)),
    }
    reused_dims = {name for name in DIMENSIONS if name in store and name not in names}
    with store.change() as change:
        for name in names:
            reset_table(change, name)
        if "dim_fx" in names:
            change.marks.pop(REVISED_RATES_TABLE, None)
        if (
            "dim_fx" in reused_dims & required_tables
            and not (
                rate_changes := find_rate_changes(change, extracts, settings)
            ).isEmpty()
        ):
            restate(change, rate_changes)
        run_concurrently(
            store.spark,
            partial(extend_dimension, change, DraftStar(extracts, settings)),
            reused_dims & required_tables,
        )
        star = BuiltStar(
            extracts,
            settings,
            given={
                name: to_lookup_dimension(change.read(name), specs[name])
                for name in reused_dims
            },
        )

        def write_table(name: str) -> None:
            if by_month and name in FACTS:
                change.replace(name, star.attach_month(star[name]), ["month"])
            else:
                change.replace(name, star[name])
            if name == "dim_fx":
                report_unreadable_responses(change, extracts)

        run_concurrently(
            store.spark, write_table, sorted(required_tables - reused_dims)
        )
    return star


def report_unreadable_responses(change: Change, extracts: Extracts) -> None:
    """Store the exchange-rate responses that yielded no quotes, as gap filling would otherwise hide them."""
    change.replace(
        UNREADABLE_RESPONSES_TABLE, unreadable_payloads(extracts["fx_payloads"])
    )


def dim_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the distinct customer addresses, with dense surrogate keys in extract order."""
    return store_table(spark, "dim_customer", source, target, settings)


def dim_product(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the distinct products with their English category and physical measurements."""
    return store_table(spark, "dim_product", source, target, settings)


def dim_location(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the distinct geolocations, keeping all coordinates and spelling variants for each postal area."""
    return store_table(spark, "dim_location", source, target, settings)


def dim_seller(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the distinct seller addresses, with dense surrogate keys in extract order."""
    return store_table(spark, "dim_seller", source, target, settings)


def dim_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the distinct order statuses, with surrogate keys in sorted order."""
    return store_table(spark, "dim_order_status", source, target, settings)


def dim_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the date dimension, spanning all purchase and review dates."""
    return store_table(spark, "dim_date", source, target, settings)


def dim_fx(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store a BRL to PLN rate for every day in the rate window, along with any unreadable responses."""
    return store_table(spark, "dim_fx", source, target, settings)


def fact_order_item(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the order lines with seven dimension keys, prices in BRL, PLN and inflation-adjusted BRL, and delay."""
    return store_table(spark, "fact_order_item", source, target, settings)


def fact_payment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the distinct payments, converted to PLN at the purchase date's rate."""
    return store_table(spark, "fact_payment", source, target, settings)


def fact_review(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store one row per review with its score, its order's review count and the response time."""
    return store_table(spark, "fact_review", source, target, settings)


def fx_quotes(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store all quotes parsed from the exchange-rate responses, along with any unreadable responses."""
    store = TableStore(spark, target)
    payloads = Extracts(spark, source)["fx_payloads"]
    store.save_all(
        {
            "fx_quotes": parse_fx_payloads(payloads),
            UNREADABLE_RESPONSES_TABLE: unreadable_payloads(payloads),
        }
    )
    return store.read("fx_quotes")


def cpi_index(spark: SparkSession, source: str) -> DataFrame:
    """Compound monthly inflation into a price index that adjusts prices to the latest month's price level."""
    return prices.build_cpi_index(Extracts(spark, source)["inflation"])
