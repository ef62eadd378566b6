"""Deterministic deduplication.

`dropDuplicates` keeps an arbitrary row. These aggregations choose the row by an explicit ordering, and
partial aggregation reduces a hot key to one row per task before the shuffle. Nulls compare as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def dedup_rows(rows: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except `position_col`, keeping the lowest position."""
    value_cols = [name for name in rows.columns if name != position_col]
    return rows.groupBy(*value_cols).agg(F.min(position_col).alias(position_col))


def distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return rows.select(column).filter(col(column).isNotNull()).distinct()


def keep_first(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key. `order_by` must be non-null and unique within each key."""
    return _pick_row_per_key(min_by, rows, keys, order_by)


def keep_last(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key. `order_by` must be non-null and unique within each key."""
    return _pick_row_per_key(max_by, rows, keys, order_by)


def is_first(keys: Sequence[str], position_col: str) -> Column:
    """Return a window expression that is true for the row with the lowest `position_col` per key."""
    return row_number().over(Window.partitionBy(*keys).orderBy(position_col)) == 1


def dedup_for_join(rows: DataFrame, position_col: str, join_key: str) -> DataFrame:
    """Like `dedup_rows`, but reuse an inner join's shuffle and sort. Drops null keys; `join_key` must not be skewed."""
    is_first_row = is_first(
        [join_key, *rows.drop(join_key, position_col).columns], position_col
    )
    return (
        rows.dropna(subset=join_key)
        .repartition(join_key)
        .withColumn("_first", is_first_row)
        .filter("_first")
        .drop("_first")
    )


def _pick_row_per_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    # Aggregate each column separately, rather than as one struct, so that Catalyst can prune unused columns.
    return rows.groupBy(*keys).agg(
        *(
            agg_func(name, sort_key).alias(name)
            for name in rows.columns
            if name not in keys
        )
    )
