"""Exact quantiles for groups of any size.

Spark's `percentile` holds all values of a group in one task. This module instead numbers the rows with
one distributed sort and looks up the two rows around each quantile's position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from starforge.operators.numbering import add_surrogate_key


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    tiebreak: str,
) -> DataFrame:
    """Compute the named, linearly interpolated quantiles and the `count` of non-null values per group.

    Groups with only nulls are omitted. `tiebreak` orders equal values so the sort can spread them across tasks.
    """
    values_df = df.filter(isnotnull(column)).select(*keys, column, tiebreak)
    ranked = add_surrogate_key(values_df, "_place", values_df.columns)
    group_stats = ranked.groupBy(*keys).agg(
        F.min("_place").alias("_start"), count("*").alias("count")
    )

    offsets = {
        name: f"{probability}D * (count - 1)" for name, probability in quantiles.items()
    }
    bounds_sql = ", ".join(
        f"floor({offset}), ceil({offset})" for offset in offsets.values()
    )
    positions = group_stats.selectExpr(
        "*", f"explode(array_distinct(array({bounds_sql}))) AS _offset"
    )
    bounds = positions.withColumn("_place", expr("_start + _offset")).join(
        ranked.select("_place", column), "_place"
    )

    def interpolate(offset: str) -> str:
        low, high = (
            f"max(IF(_offset = {round_fn}({offset}), {column}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        weight = f"({offset} - floor({offset}))"
        return f"IF({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"

    return bounds.groupBy(*keys, "count").agg(
        *(expr(interpolate(offsets[name])).alias(name) for name in quantiles)
    )
