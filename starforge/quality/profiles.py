"""Profile the raw extracts before a load and the warehouse tables after it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starforge.operators.columns import prepend_labels, union_by_name
from starforge.plans.star import PreviewStar, StoredStar, build_star
from starforge.quality.constraints import per_column
from starforge.schema import TABLES, TableSpec
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import RAW_EXTRACTS, ROW_NO
from starforge.warehouse.refresh import scratch_warehouse

PREVIEW_ROWS = {
    "dim_customer": 5,
    "dim_seller": 5,
    "dim_date": 5,
    "dim_fx": 5,
    "dim_order_status": 10,
    "fact_order_item": 5,
    "fact_payment": 5,
    "fact_review": 5,
}


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type and non-null count, plus the table's row count, in a single scan."""
    stat_exprs = [
        f"struct('{column}' AS column_name, '{data_type}' AS data_type, "
        f"count(*) AS row_count, count(`{column}`) AS non_null)"
        for column, data_type in df.dtypes
    ]
    return per_column(df, table_name, stat_exprs)


def profile_values(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's exact distinct count and maximum string length, plus the duplicate row count.

    Uses a single scan: distinct rows are unpivoted to one row per cell, with one value column per data type.
    """
    data_types = list(
        dict.fromkeys(["string", *(data_type for _, data_type in df.dtypes)])
    )
    value_cols = [f"slot_{index}" for index in range(len(data_types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    (
                        f"`{column}`"
                        if value_type == data_type
                        else f"CAST(NULL AS {value_type})"
                    )
                    for value_type in data_types
                ),
            ]
        )
        for index, (column, data_type) in enumerate(df.dtypes)
    )
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    unpivoted = distinct_rows.selectExpr(
        "copies",
        f"stack({len(df.columns)}, {stack_args}) AS (place, {', '.join(value_cols)})",
    )
    value_counts = unpivoted.groupBy("place", *value_cols).agg(
        F.sum("copies").alias("copies"), count("*").alias("distinct_rows")
    )
    is_not_null = " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols)
    column_stats = value_counts.groupBy("place").agg(
        expr("sum(copies) AS row_count"),
        expr(f"sum(copies) FILTER (WHERE {is_not_null}) AS non_null"),
        expr(f"count_if({is_not_null}) AS distinct_values"),
        expr(f"max(length({value_cols[0]})) AS max_length"),
        expr("sum(copies - distinct_rows) AS repeated_rows"),
    )
    # Start from the schema so that an empty table still yields one row per column.
    schema_columns = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "place", "column_name"
    )
    count_cols = ["row_count", "non_null", "distinct_values", "repeated_rows"]
    return prepend_labels(
        schema_columns.join(column_stats, "place", "left")
        .fillna(0, count_cols)
        .drop("place"),
        table_name=table_name,
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the `num_rows` rows with the lowest keys. Spark takes the top N per partition, avoiding a full sort."""
    return df.orderBy(key).limit(num_rows)


def profile_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Profile every raw extract: row, non-null, distinct and duplicate row counts, and maximum string length."""
    extracts = Extracts(spark, source).open(*RAW_EXTRACTS)
    return union_by_name(
        profile_values(extracts[name].drop(ROW_NO), name) for name in RAW_EXTRACTS
    )


def profile_warehouse(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the columns of a stored warehouse. A folder of extracts is first loaded into a temporary warehouse."""
    store = TableStore(spark, source)
    if not store.tables:
        store = scratch_warehouse(build_star(spark, source, settings))
    return union_by_name(profile(store.read(name), name) for name in TABLES)


def preview_tables(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first rows of the tables in `PREVIEW_ROWS`, unpivoted to one row per cell."""
    store = TableStore(spark, source)
    max_rows = max(PREVIEW_ROWS.values())
    star = (
        StoredStar(store, settings)
        if store.tables
        else PreviewStar(Extracts(spark, source), settings, max_rows)
    )
    return union_by_name(
        _unpivot_cells(
            preview(df, star.specs[name].key, PREVIEW_ROWS[name]), star.specs[name]
        )
        for name, df in star.tables(*PREVIEW_ROWS).items()
    )


def _unpivot_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    stack_args = [
        (
            f"'{field.name}', string({field.name}), double(NULL)"
            if field.built_type in ("string", "date")
            else f"'{field.name}', string(NULL), double({field.name})"
        )
        for field in spec.fields[1:]
    ]
    return df.selectExpr(
        f"'{spec.name}' AS table_name",
        f"bigint({spec.key}) AS sk",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text_value, number_value)",
    )
