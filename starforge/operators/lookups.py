"""Joins from a fact to its dimensions.

Only tables whose size is bounded by the date range get a broadcast hint. For all others Spark compares
the size with its broadcast threshold, and above it splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from starforge.functions.calendar import day_of, month_start
from starforge.operators.columns import union_by_name

ADDRESS = ["zip", "city", "state"]

# Approximate row count above which a key is considered hot.
HOT_ROWS = 100_000
_KEY_BINS = 1024


def has_hot_key(*key_dfs: DataFrame) -> bool:
    """Return whether the union of these single-column DataFrames contains a non-null hot key.

    Rows are counted in a fixed number of hash bins to keep the shuffle small. A hot key shows up as a bin
    whose count is well above the mean.
    """
    bins = (
        union_by_name(df.toDF("key") for df in key_dfs)
        .dropna()
        .groupBy(pmod(xxhash64("key"), _KEY_BINS))
        .count()
    )
    return bool(
        bins.agg(F.max("count") - F.sum("count") / _KEY_BINS > HOT_ROWS).first()[0]
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    even: bool = False,
) -> DataFrame:
    """Equi-join `rows` to `table` so that adaptive query execution (AQE) can split skewed partitions of `rows`.

    AQE only splits a join when both sides come directly from a shuffle, which is not the case for a table
    just grouped by the join key. `greatest(key, key)` equals the key but hides that partitioning.
    Set `even` when the keys are known to be free of skew, to avoid the extra shuffle of `table`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if even:
        return rows.join(table, join_keys, how)
    return rows.join(
        table.withColumns({key: expr(f"greatest({key}, {key})") for key in join_keys}),
        join_keys,
        how,
    )


def lookup_key(
    rows: DataFrame, dimension: DataFrame, on: str | Mapping[str, str], key: str
) -> DataFrame:
    """Add the `key` of every matching dimension row, dropping unmatched rows.

    `on` is either the shared join column or a mapping from columns of `rows` to dimension columns.
    """
    column_map = {on: on} if isinstance(on, str) else on
    keys_df = dimension.selectExpr(
        key, *(f"{dim_col} AS {fact_col}" for fact_col, dim_col in column_map.items())
    )
    return lookup(rows, keys_df, list(column_map))


def lookup_first_key(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Add the lowest `key` among the matching dimension rows, avoiding join fan-out."""
    return lookup(rows, dimension.groupBy(*on).agg(F.min(key).alias(key)), on, how)


def lookup_location(
    addresses: DataFrame, dim_location: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the lowest `geo_sk` that matches exactly on zip (as a string), city and state."""
    locations = dim_location.withColumn("zip", col("zip").cast("string"))
    return lookup_first_key(addresses, locations, ADDRESS, "geo_sk", how)


def lookup_date_key(
    rows: DataFrame, time_col: str, dim_date: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `time_sk` for the date of `time_col`."""
    dates = broadcast(dim_date.selectExpr("date AS _day", "time_sk"))
    return rows.join(dates, day_of(time_col) == col("_day"), how).drop("_day")


def lookup_rate(
    rows: DataFrame, time_col: str, dim_fx: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `fx_sk` and `rate` for the date of `time_col`. With gap-filled rates this is an as-of join."""
    rates = broadcast(dim_fx.selectExpr("date AS _day", "fx_sk", "rate"))
    return rows.join(rates, day_of(time_col) == col("_day"), how).drop("_day")


def lookup_cpi(rows: DataFrame, time_col: str, cpi: DataFrame) -> DataFrame:
    """Add the `cpi` and `base` for the month of `time_col`, or nulls if the index lacks that month."""
    monthly_cpi = broadcast(cpi.selectExpr("month AS _month", "cpi", "base"))
    return rows.join(monthly_cpi, month_start(time_col) == col("_month"), "left").drop(
        "_month"
    )


def exclude_existing_rows(
    rows: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows not found in `existing_df`, using a null-safe anti join on `columns`."""
    existing_keys = existing_df.selectExpr(
        *(f"{name} AS _known_{name}" for name in columns)
    )
    return rows.join(
        existing_keys,
        expr(" AND ".join(f"{name} <=> _known_{name}" for name in columns)),
        "left_anti",
    )
