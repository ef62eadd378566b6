"""Constraint checks on the ten tables as built, before a load quarantines any rows."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.columns import union_by_name
from starforge.operators.lookups import ADDRESS
from starforge.plans.star import build_star, draft_star
from starforge.quality.constraints import (
    StarValidator,
    domain_violations,
    foreign_key_violations,
    key_violations,
    count_null_violations,
)
from starforge.schema import NATURAL_IDS, TABLES, rejected_table
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore


def check_not_null(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls in every required column."""
    star = draft_star(spark, source, settings)
    return union_by_name(
        count_null_violations(table, star.specs[name])
        for name, table in star.tables(*TABLES).items()
    )


def check_domains(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the values that exceed their column's length or range limit."""
    star = draft_star(spark, source, settings)
    return union_by_name(
        domain_violations(table, star.specs[name])
        for name, table in star.tables(*TABLES).items()
    )


def check_primary_key(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls and duplicates in each table's primary key."""
    star = build_star(spark, source, settings)
    return union_by_name(
        key_violations(table, name, [star.specs[name].key])
        for name, table in star.tables(*TABLES).items()
    )


def check_unique_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls and duplicates in the primary keys and in the natural keys used for lookups."""
    star = build_star(spark, source, settings)
    tables = star.tables(*TABLES)
    unique_keys = [
        *((name, [spec.key]) for name, spec in star.specs.items()),
        *((name, [natural_id]) for name, natural_id in NATURAL_IDS.items()),
        ("dim_location", ADDRESS),
    ]
    return union_by_name(
        key_violations(tables[name], name, key_columns)
        for name, key_columns in unique_keys
    )


def check_foreign_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the fact rows that reference a missing or rejected dimension row, for all twelve foreign keys."""
    star = build_star(spark, source, settings)
    return foreign_key_violations(star.tables(*TABLES), star.specs)


def quarantine_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write rejected rows in full to quarantine tables, and return each row's key and rejection reason."""
    store = TableStore(spark, target)
    results = StarValidator(build_star(spark, source, settings)).verdicts()
    store.save_all(
        {rejected_table(name): result.rejected() for name, result in results.items()}
    )
    return union_by_name(
        store.read(rejected_table(name)).selectExpr(
            f"'{name}' AS table_name",
            f"bigint({result.spec.key}) AS sk",
            "reason",
            "column_name",
        )
        for name, result in results.items()
    )
