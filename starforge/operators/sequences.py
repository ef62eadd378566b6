"""Lag, lead and row numbers per key, including hot keys too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from starforge.operators.lookups import lookup
from starforge.operators.numbering import add_surrogate_key
from starforge.session import materialize

# Maximum number of rows per key to process in a single window task.
WINDOW_ROWS = 100_000


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the keys with more than `WINDOW_ROWS` rows, or None if there are none."""
    hot_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > WINDOW_ROWS).select(key)
    )
    return None if hot_keys.isEmpty() else hot_keys


def add_neighbours(
    rows: DataFrame, key: str, position: str, column: str, hot: DataFrame | None
) -> DataFrame:
    """Add the row number (`place`) and the lag (`previous`) and lead (`following`) of `column` per non-null key.

    Regular keys use a window. Keys in `hot` use a distributed sort and self-joins to the adjacent rows.
    """
    if hot is None:
        return _add_neighbours_by_window(rows, key, position, column)
    regular_df = _add_neighbours_by_window(
        lookup(rows, hot, key, "left_anti"), key, position, column
    )
    return regular_df.unionByName(
        _add_neighbours_by_sort(
            lookup(rows, hot, key, "left_semi"), key, position, column
        )
    )


def _add_neighbours_by_window(
    rows: DataFrame, key: str, position: str, column: str
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(position)
    window_exprs = {
        "place": row_number(),
        "previous": lag(column),
        "following": lead(column),
    }
    return rows.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )


def _add_neighbours_by_sort(
    rows: DataFrame, key: str, position: str, column: str
) -> DataFrame:
    numbered = add_surrogate_key(rows, "_number", [key, position])
    joined = lookup(
        numbered, numbered.groupBy(key).agg(F.min("_number").alias("_start")), key
    )
    for name, offset in (("previous", 1), ("following", -1)):
        shifted = numbered.selectExpr(
            key, f"_number + {offset} AS _number", f"{column} AS {name}"
        )
        joined = joined.join(shifted, [key, "_number"], "left")
    return joined.withColumn("place", F.expr("_number - _start + 1")).drop(
        "_number", "_start"
    )
