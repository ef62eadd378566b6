"""Append new members from the extracts to stored dimensions, preserving existing surrogate keys."""

from pyspark.sql import DataFrame

from starforge.incremental.deliveries import (
    assign_next_keys,
    align_schema,
    filter_new_rows,
)
from starforge.plans.star import CALENDAR_DIMENSIONS, Star
from starforge.schema import NATURAL_IDS, TableSpec
from starforge.sinks.store import Change


def identity(spec: TableSpec) -> list[str]:
    """Return the columns that uniquely identify a dimension row. The other columns are derived from them."""
    if spec.name in CALENDAR_DIMENSIONS:
        return ["date"]
    return [column for column in spec.columns[1:] if column != "category_en"]


def extend_dimension(change: Change, current: Star, name: str) -> None:
    """Append the rows of `current` that are not stored yet, assigning the next surrogate keys."""
    store, spec = change.store, current.specs[name]
    new_rows = filter_new_rows(
        store,
        name,
        current[name].withColumnRenamed(spec.key, "position"),
        identity(spec),
    )
    sort_column = "status" if name == "dim_order_status" else "position"
    keyed = assign_next_keys(
        store, name, new_rows, spec.key, [sort_column], current.settings.key_type
    )
    if not keyed.isEmpty():
        change.append(name, align_schema(change, name, keyed.select(spec.columns)))


def to_lookup_dimension(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Prepare a stored dimension for fact lookups by dropping metadata columns and superseded inferred members."""
    if "inferred" not in stored.columns:
        return stored.select(spec.columns)
    source_members = stored.filter("inferred IS NULL")
    natural_id = NATURAL_IDS[spec.name]
    unresolved_members = stored.filter("inferred").join(
        source_members.select(natural_id).distinct(), natural_id, "left_anti"
    )
    return source_members.unionByName(unresolved_members).select(spec.columns)
