"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.sqltext import sql_for

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ten", "ru", "sha", "po", "ne", "vir", "da", "qu", "el")


def words(
    seed: int | str, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(
    seed: int | str, count: int = 80, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    return " ".join(words(seed, count, syllables))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses. Each column's value is its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in column_names.split())
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the documents in `data_dir`."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql_for(query_name)).to_arrow_table()
