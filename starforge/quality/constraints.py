"""Distributed checks for the warehouse constraints, which Parquet does not enforce.

The aggregate checks return one row per constraint, even when it has no violations. `StarValidator`
validates individual rows so that a load can accept or reject them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_bucket_number, count, expr

from starforge.operators.columns import conform_to_schema, prepend_labels, union_by_name
from starforge.parallel import OnceCache, run_concurrently
from starforge.plans.star import BuiltStar
from starforge.schema import TableSpec


class PrimaryKeyError(RuntimeError):
    """Raised when a table's primary key values are not exactly 1..N."""


def count_null_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total rows and nulls for each required column in a single scan."""
    count_exprs = [
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({condition}) AS violations)"
        for name, condition in _null_violation_conditions(spec).items()
    ]
    return per_column(table, spec.name, count_exprs)


def domain_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the values that exceed each constrained column's length or range limit in a single scan."""
    count_exprs = [
        f"struct('{name}' AS column_name, count_if({condition}) AS violations)"
        for name, condition in _domain_violation_conditions(spec).items()
    ]
    return per_column(table, spec.name, count_exprs)


def per_column(
    table: DataFrame, table_name: str, aggregates: Sequence[str]
) -> DataFrame:
    """Evaluate struct-valued SQL aggregates in one pass, and return each as a row labeled with `table_name`."""
    summary = table.selectExpr(f"array({', '.join(aggregates)}) AS per_column")
    return prepend_labels(
        summary.selectExpr("inline(per_column)"), table_name=table_name
    )


def key_violations(
    table: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return a single row with the null and duplicate counts for a key."""
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    counts = (
        table.groupBy(*key_columns)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            f"coalesce(sum(copies) FILTER (WHERE {has_null}), 0) AS null_rows",
            f"count_if(copies > 1 AND NOT ({has_null})) AS repeated_keys",
            f"coalesce(sum(copies - 1) FILTER (WHERE NOT ({has_null})), 0) AS surplus_rows",
        )
    )
    return prepend_labels(
        counts, table_name=table_name, key_columns=",".join(key_columns)
    )


def foreign_key_references(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return one (`fact`, `dimension`, `sk`) row per fact row and foreign key."""

    def unpivot_foreign_keys(fact_spec: TableSpec) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', bigint({key})" for name, key in fact_spec.foreign_keys.items()
        )
        return tables[fact_spec.name].selectExpr(
            f"'{fact_spec.name}' AS fact",
            f"stack({len(fact_spec.foreign_keys)}, {stack_args}) AS (dimension, sk)",
        )

    return union_by_name(
        unpivot_foreign_keys(spec) for spec in specs.values() if spec.foreign_keys
    )


def dimension_violations(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return each dimension row's `dimension` and `sk`, with its first violation's `reason` and `column_name`, if any."""
    validated = union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS dimension",
            f"bigint({spec.key}) AS sk",
            f"{first_violation_sql(spec, {})} AS f",
        )
        for name, spec in specs.items()
        if not spec.foreign_keys
    )
    return validated.select("dimension", "sk", "f.*")


def foreign_key_violations(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Count the fact rows and distinct key values with no valid dimension row, per foreign key.

    All foreign keys share one join. Fact rows are pre-aggregated by key, so a hot key cannot skew it.
    """
    reference_counts = (
        foreign_key_references(tables, specs).groupBy("fact", "dimension", "sk").count()
    )
    orphan_keys = reference_counts.join(
        dimension_violations(tables, specs).filter("reason IS NULL"),
        ["dimension", "sk"],
        "left_anti",
    )
    violation_counts = orphan_keys.groupBy("fact", "dimension").agg(
        F.sum("count").alias("violations"), count("sk").alias("missing_keys")
    )
    values_sql = ", ".join(
        str((name, *relation))
        for name in specs
        for relation in specs[name].foreign_keys.items()
    )
    relations = reference_counts.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS relations(fact, dimension, column_name)"
    )
    return relations.join(violation_counts, ["fact", "dimension"], "left").fillna(0)


@dataclass(frozen=True)
class ValidationResult:
    """A validated table. Each row's `fault` holds the rejection reason and column, or null if the row is valid."""

    spec: TableSpec
    rows: DataFrame
    built_rows: int
    rejected_rows: int

    def accepted(self) -> DataFrame:
        """Return the valid rows, cast to the warehouse schema."""
        return conform_to_schema(
            self.rows.filter("fault IS NULL"), self.spec.stored_types
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows with all columns as built, plus `reason` and `column_name`."""
        return self.rows.filter("fault IS NOT NULL").selectExpr(
            "* EXCEPT (fault)", "fault.*"
        )


class StarValidator:
    """Validates each table of a star schema on first access and caches the result."""

    def __init__(self, star: BuiltStar) -> None:
        self.star = star
        self.verdict = OnceCache(self._validate)

    def verdicts(self) -> dict[str, ValidationResult]:
        """Validate all ten tables concurrently and return the results by table name."""
        self.star.extracts.parse_whole("raw_orders")
        return run_concurrently(self.star.spark, self.verdict, self.star.specs)

    def flagged_fact(self, name: str) -> DataFrame:
        """Build a fact whose foreign keys are odd when they reference a rejected row; see `encode_rejection_flag`."""
        star = self.star
        dimensions = star.tables(*star.specs[name].foreign_keys)
        flagged_dims = {
            dim_name: encode_rejection_flag(table, star.specs[dim_name])
            for dim_name, table in dimensions.items()
        }
        return BuiltStar(star.extracts, star.settings, given=flagged_dims)[name]

    def _validate(self, name: str) -> ValidationResult:
        star, spec = self.star, self.star.specs[name]
        if not spec.foreign_keys:
            return validate(star[name], spec, {})
        return validate(
            self.flagged_fact(name),
            spec,
            run_concurrently(star.spark, self.verdict, spec.foreign_keys),
        )


def encode_rejection_flag(dimension: DataFrame, spec: TableSpec) -> DataFrame:
    """Encode a rejection flag in each key's lowest bit: double the key, and add 1 if the row is invalid.

    The encoding preserves sort order, so a fact built on flagged keys has the same rows. Its existing
    lookups also identify orphans, whereas detecting them afterwards would take one shuffle per dimension.
    """
    return dimension.withColumn(
        spec.key,
        expr(f"2L * {spec.key} + int({first_violation_sql(spec, {})} IS NOT NULL)"),
    )


def validate(
    table: DataFrame, spec: TableSpec, dimension_results: Mapping[str, ValidationResult]
) -> ValidationResult:
    """Find each row's first violation, checking 'null', then 'domain', then 'orphan'.

    Facts must have flagged foreign keys, which are decoded in the result. Validating a dimension guarantees
    that its keys are 1..N, so a foreign key is valid if it is in that range and its rejection flag is not set.
    """
    decoded_keys = {
        key: f"CAST({key} DIV 2 AS {spec.built_types[key]}) AS {key}"
        for key in spec.foreign_keys.values()
    }
    orphan_conditions = {
        key: f"{key} % 2 = 1 OR {key} DIV 2 NOT BETWEEN 1 AND {dimension_results[name].built_rows}"
        for name, key in spec.foreign_keys.items()
    }
    columns = [decoded_keys.get(name, name) for name in spec.columns]
    validated = table.selectExpr(
        *columns, f"{first_violation_sql(spec, orphan_conditions)} AS fault"
    )

    # Bitmaps count distinct keys exactly while shuffling one bit per row.
    bucket_stats = validated.groupBy(bitmap_bucket_number(spec.key)).agg(
        expr("count(*) AS built"),
        expr("count(fault) AS rejected"),
        expr(
            f"bitmap_count(bitmap_construct_agg(bitmap_bit_position({spec.key}))) AS keys"
        ),
        expr(f"min({spec.key}) AS lowest"),
        expr(f"max({spec.key}) AS highest"),
    )
    totals = bucket_stats.selectExpr(
        "sum(built)", "sum(rejected)", "sum(keys)", "min(lowest)", "max(highest)"
    )
    row_count, rejected_count, key_count, min_key, max_key = (
        value or 0 for value in totals.first()
    )
    if row_count and (key_count, min_key, max_key) != (row_count, 1, row_count):
        raise PrimaryKeyError(
            f"{spec.name} has {row_count} rows, but {key_count} distinct keys from {min_key} to {max_key}"
        )
    return ValidationResult(spec, validated, row_count, rejected_count)


def _null_violation_conditions(spec: TableSpec) -> dict[str, str]:
    return {
        field.name: f"{field.name} IS NULL" for field in spec.fields if field.required
    }


def _domain_violation_conditions(spec: TableSpec) -> dict[str, str]:
    return {
        field.name: field.beyond_limit for field in spec.fields if field.beyond_limit
    }


def first_violation_sql(spec: TableSpec, orphan_conditions: dict[str, str]) -> str:
    """Build a SQL expression for a row's first violation. Within each reason, columns are checked alphabetically."""
    conditions_by_reason = {
        "null": _null_violation_conditions(spec),
        "domain": _domain_violation_conditions(spec),
        "orphan": orphan_conditions,
    }
    when_clauses = [
        f"WHEN {conditions[name]} THEN struct('{reason}' AS reason, '{name}' AS column_name)"
        for reason, conditions in conditions_by_reason.items()
        for name in sorted(conditions)
    ]
    return f"CASE {' '.join(when_clauses)} END"
