"""Register typed tables in the Spark catalog so that SQL users can query them by name.

All tables are external: dropping one removes its catalog entry but keeps its data files.
"""

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.columns import conform_to_schema, timestamps_to_dates
from starforge.schema import TableSpec


def database_for(folder: str) -> str:
    """Derive a database name from the folder path, so that two targets never share tables by accident."""
    return f"starforge_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(folder)}"
    )


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop an external table if it exists."""
    if _external_table_exists(
        spark, qualified_name := _quote_identifier(database, table)
    ):
        spark.sql(f"DROP TABLE {qualified_name}")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    types: Mapping[str, str],
    folder: str,
    layout_clause: str = "",
) -> None:
    """Create an external Parquet table at `folder`, which may be empty or already contain data."""
    columns_ddl = ", ".join(
        f"{_quote_identifier(column)} {dtype}" for column, dtype in types.items()
    )
    spark.sql(
        f"CREATE TABLE {_quote_identifier(database, table)} ({columns_ddl}) USING parquet {layout_clause} LOCATION {_quote_literal(folder)}"
    )


def drop_tables(spark: SparkSession, database: str, specs: Iterable[TableSpec]) -> None:
    """Drop any existing warehouse tables, facts before dimensions."""
    for spec in reversed(list(specs)):
        drop_table(spark, database, spec.name)


def create_or_repoint_table(
    spark: SparkSession,
    database: str,
    table: str,
    types: Mapping[str, str],
    folder: str,
) -> None:
    """Create a table at `folder`, or update an existing table's location so that it stays available to readers.

    The table is only recreated if its schema changes, because the catalog cannot alter column types.
    """
    qualified_name = _quote_identifier(database, table)
    if _external_table_exists(spark, qualified_name) and dict(
        spark.table(qualified_name).dtypes
    ) == dict(types):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(folder)}")
    else:
        drop_table(spark, database, table)
        create_table(spark, database, table, types, folder)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(_quote_identifier(database, table))


def append_rows(df: DataFrame, database: str, table: str) -> None:
    """Append to an existing table, matching columns by name and truncating timestamps to dates."""
    types = dict(read_table(df.sparkSession, database, table).dtypes)
    conform_to_schema(timestamps_to_dates(df), types).write.insertInto(
        _quote_identifier(database, table)
    )


def _external_table_exists(spark: SparkSession, qualified_name: str) -> bool:
    """Return whether the table exists. Raise if it is not external, as dropping a managed table deletes its data."""
    if not spark.catalog.tableExists(qualified_name):
        return False
    if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{qualified_name} is not an external table; drop it by hand or choose another database"
        )
    return True


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
