"""Helpers for reordering, casting and adding columns, and for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to a zero-based position, keeping the order of the others."""
    other_cols = [column for column in df.columns if column != name]
    return df.select(*other_cols[:position], name, *other_cols[position:])


def timestamps_to_dates(df: DataFrame) -> DataFrame:
    """Cast every timestamp-typed column to a date."""
    return df.withColumns(
        {
            name: to_date(name)
            for name, dtype in df.dtypes
            if dtype.startswith("timestamp")
        }
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select columns by name in `schema` order and cast them to its types, dropping any others."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source DataFrame after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
