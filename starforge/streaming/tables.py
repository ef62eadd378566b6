"""Streaming loads for the warehouse's fact and dimension tables.

Each job processes the data that has arrived since its last run and returns its table; see `runner.open_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.incremental.deliveries import assign_next_keys
from starforge.plans.dimensions import rename_geolocation_columns
from starforge.plans.facts import PAYMENT_COLUMNS, match_payments, normalize_payments
from starforge.schema import table_specs
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import ROW_NO
from starforge.streaming.runner import (
    write_bucketed,
    process_available_batches,
    deduplicate_stream,
    open_stream,
)
from starforge.warehouse.tables import update_dimensions, working_store


def stream_fact_payment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate incoming payments, look up their dimension keys and convert their currency.

    Orders and dimensions are assumed to be complete.
    """
    store = working_store(spark, target)
    extracts = Extracts(spark, source)
    star = update_dimensions(
        store, extracts, settings, *table_specs()["fact_payment"].foreign_keys
    )
    headers = write_bucketed(star.payment_headers(), "order_id")
    payments = normalize_payments(open_stream(extracts, "raw_payments", store, inbox))

    def append_batch(change: Change, batch: DataFrame) -> None:
        change.append(
            "fact_payment", match_payments(batch, headers).select(PAYMENT_COLUMNS)
        )

    return process_available_batches(
        deduplicate_stream(payments, payments.drop(ROW_NO).columns),
        store,
        "fact_payment",
        append_batch,
    )


def stream_dim_location(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    inbox: str | None = None,
) -> DataFrame:
    """Append new geolocation rows from a stream to the location dimension. Existing surrogate keys never change."""
    store = working_store(spark, target)
    locations = rename_geolocation_columns(
        open_stream(Extracts(spark, source), "raw_geolocation", store, inbox)
    )

    def append_batch(change: Change, batch: DataFrame) -> None:
        keyed_locations = assign_next_keys(
            store, "dim_location", batch, "geo_sk", batch.columns, settings.key_type
        )
        change.append("dim_location", keyed_locations)

    return process_available_batches(
        deduplicate_stream(locations, locations.drop(ROW_NO).columns),
        store,
        "dim_location",
        append_batch,
    )
