"""Time series helpers: date spines, gap filling and cumulative products.

A series has at most one row per day, so window sizes are bounded by the date range regardless of the
source row count. For tables of unbounded size, see `starforge.operators.filling`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    isnotnull,
    last,
    lead,
    product,
    to_date,
    when,
)

from starforge.functions.calendar import day_of
from starforge.operators.columns import union_by_name


def date_bounds(*columns: tuple[DataFrame, str]) -> DataFrame:
    """Return one row with the `first` and `last` date across the given time columns, or nulls if there are none."""
    dates = union_by_name(
        df.select(day_of(time_col).alias("day")) for df, time_col in columns
    )
    return dates.agg(F.min("day").alias("first"), F.max("day").alias("last"))


def date_spine(bounds: DataFrame, name: str = "date", step: str = "1 DAY") -> DataFrame:
    """Explode each row into one row per `step` from its `first` to its `last` date, inclusive."""
    dates = expr(f"IF(first <= last, sequence(first, last, INTERVAL {step}), NULL)")
    return bounds.withColumn(name, explode(dates))


def densify(series: DataFrame, spine: DataFrame, on: str | list[str]) -> DataFrame:
    """Left-join the series onto the date spine, leaving nulls where the series has gaps."""
    return spine.drop("first", "last").join(series, on, "left")


def fill_missing_periods(
    series: DataFrame, time_col: str, step: str, by: Sequence[str] = ()
) -> DataFrame:
    """Insert the missing periods between the first and last row of each series, with all measures set to 0."""
    next_time = lead(time_col).over(Window.partitionBy(*by).orderBy(time_col))
    bounds = {
        "first": col(time_col),
        "last": coalesce(to_date(next_time - expr(f"INTERVAL {step}")), time_col),
    }
    measures = [name for name in series.columns if name not in (time_col, *by)]
    fill_exprs = {name: expr(f"IF({time_col} = first, {name}, 0)") for name in measures}
    return (
        date_spine(series.withColumns(bounds), time_col, step)
        .withColumns(fill_exprs)
        .select(series.columns)
    )


def running_window(order_by: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _whole(order_by: str, by: Sequence[str]) -> WindowSpec:
    return running_window(order_by, by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filled_value(value: Column | str, order_by: str, by: Sequence[str] = ()) -> Column:
    """Forward-fill nulls, backfilling leading nulls with the first non-null value in the series."""
    return coalesce(
        last(value, True).over(running_window(order_by, by)),
        first(value, True).over(_whole(order_by, by)),
    )


def cumulative_product(
    factor: Column | str, order_by: str, by: Sequence[str] = ()
) -> Column:
    """Return the cumulative product of `factor`. A null factor yields null and is skipped in later rows."""
    return when(isnotnull(factor), product(factor).over(running_window(order_by, by)))


def final_value(value: Column | str, order_by: str, by: Sequence[str] = ()) -> Column:
    """Return the value from the last row of the series, even if it is null."""
    return last(value).over(_whole(order_by, by))
