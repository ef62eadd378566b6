"""Helpers for reading a corpus, fingerprinting its rows and joining results back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)

from starforge.operators.lookups import lookup
from starforge.session import configure_session

# Key tables hold only a few numbers or fingerprints per row, so a broadcast of this size is tens of megabytes.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def fingerprint(*columns: str) -> Column:
    """Return a non-null 128-bit hash of the columns. Nulls hash differently from any other value."""
    digests = (coalesce(md5(col(name).cast("string")), lit("")) for name in columns)
    return unhex(md5(concat_ws(":", *digests)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_keys(
    df: DataFrame, keys_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized key table, broadcasting it if its row count is small, else splitting hot keys."""
    if keys_df.count() <= BROADCAST_ROWS:
        return df.join(broadcast(keys_df), on, how)
    return lookup(df, keys_df, on, how)
