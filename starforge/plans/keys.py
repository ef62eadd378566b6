"""Surrogate key generation strategies."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number, struct

from starforge.operators.numbering import add_surrogate_key

# Takes a DataFrame, the key name and the sort columns; returns the DataFrame with the key as its first column.
KeyStrategy = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def dense_keys(key_type: str) -> KeyStrategy:
    """Return a strategy that assigns keys 1..N, as persisted tables require. It costs a sort and a checkpoint."""
    return partial(add_surrogate_key, key_type=key_type)


def first_keys(limit: int) -> KeyStrategy:
    """Return a strategy that keeps only the rows with dense keys 1..`limit`. Each task emits at most `limit` rows."""

    def assign_keys(rows: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
        key = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return rows.orderBy(*order_by).limit(limit).select(key.alias(name), "*")

    return assign_keys


def positional_keys(rows: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
    """Use the sort columns themselves as the key.

    These keys identify and order rows exactly like dense keys, without a sort or checkpoint. Reports that
    do not output keys get the same result from a single lazy plan that Catalyst can prune.
    """
    key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return rows.select(key.alias(name), "*")


def arbitrary_keys(rows: DataFrame, name: str, _order_by: Sequence[str]) -> DataFrame:
    """Assign unique, unordered keys. They are nondeterministic, so the result must be written out."""
    return rows.select(monotonically_increasing_id().alias(name), "*")


INT_KEYS = dense_keys("int")
BIGINT_KEYS = dense_keys("bigint")
