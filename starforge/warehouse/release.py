"""Load repaired rows from quarantine into a validated warehouse, without a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starforge.operators.columns import conform_to_schema, union_by_name
from starforge.operators.dedup import keep_last
from starforge.operators.lookups import lookup
from starforge.parallel import run_concurrently
from starforge.plans.keys import positional_keys
from starforge.plans.star import EXTRACT_DIMENSIONS, BuiltStar
from starforge.quality.constraints import StarValidator, first_violation_sql
from starforge.schema import DIMENSIONS, FACTS, TableSpec, rejected_table, table_specs
from starforge.session import materialize_as_parquet
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change, TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import CHANGE_LOGS, CHANGE_ORDER, ROW_NO
from starforge.warehouse.delta import PROGRESS
from starforge.warehouse.refresh import RELEASE, declare, publish
from starforge.warehouse.tables import VALIDATED

_REPORT_TABLE = f"{RELEASE}report"


def quarantine_release(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Repair rejected dimension rows from the change logs, and load them along with their dependent fact rows.

    `source` holds the extracts that the warehouse at `target` was loaded from, and their change logs. If the target
    has no warehouse, a full load runs first. Released rows keep their keys, and all tables change in one commit.
    Returns every originally rejected row with its current validation result.
    """
    store = TableStore(spark, target)
    extracts = Extracts(spark, source)
    specs = table_specs(settings.key_type)
    if PROGRESS in store.marks:
        raise ValueError(
            f"{store.root} is built from deliveries, the next of which would undo a release"
        )
    if not store.marks.get(VALIDATED):
        publish(StarValidator(BuiltStar(extracts, settings)), store, database)
    with store.change() as change:

        def release_table(name: str) -> DataFrame:
            quarantined = store.read(rejected_table(name)).selectExpr(
                *specs[name].columns, "bigint(NULL) AS change_no"
            )
            if name in EXTRACT_DIMENSIONS:
                repairs = _build_repaired_rows(
                    change, quarantined, specs[name], extracts
                )
                quarantined = quarantined.join(
                    repairs, specs[name].key, "left_anti"
                ).unionByName(repairs)
            return _revalidate_and_release(change, quarantined, specs[name])

        reports = run_concurrently(spark, release_table, DIMENSIONS) | run_concurrently(
            spark, release_table, FACTS
        )
        change.upsert(
            _REPORT_TABLE, union_by_name(reports.values()), ["table_name", "sk"]
        )
    declare(store, specs, database)
    return store.read(_REPORT_TABLE)


def _build_repaired_rows(
    change: Change, quarantined: DataFrame, spec: TableSpec, extracts: Extracts
) -> DataFrame:
    """Return the quarantined rows that have change log entries, with the latest entry's values and `change_no`."""
    build, (extract, *lookups) = EXTRACT_DIMENSIONS[spec.name]
    values = struct(*spec.columns[1:]).alias("values")

    def derive_attributes(records: DataFrame, position_column: str) -> DataFrame:
        inputs = (
            records.withColumn(ROW_NO, col(position_column)),
            *(extracts[name] for name in lookups),
        )
        rows = build(*inputs, keying=positional_keys, distinct=False)
        return rows.select(col(spec.key).alias(position_column), values)

    # A failed repair still overwrites the row's values, so map quarantined rows to their source records only once.
    lineage_table = f"{RELEASE}records_{spec.name}"
    if lineage_table not in change.tables:
        lineage = derive_attributes(extracts[extract], ROW_NO).join(
            quarantined.select(spec.key, values), "values"
        )
        change.replace(lineage_table, lineage.drop("values"))
    change_log = extracts[CHANGE_LOGS[extract]]
    latest_changes = keep_last(
        lookup(change_log, change.read(lineage_table), ROW_NO),
        [spec.key],
        *CHANGE_ORDER,
    )
    updates = latest_changes.select(spec.key, "change_no", "deleted").join(
        derive_attributes(change_log, "change_no"), "change_no"
    )
    matched = quarantined.select(spec.key, values.alias("before")).join(
        updates, spec.key
    )
    return matched.selectExpr(
        spec.key, "inline(array(IF(deleted, before, `values`)))", "change_no"
    )


def _revalidate_and_release(
    change: Change, quarantined: DataFrame, spec: TableSpec
) -> DataFrame:
    """Move quarantined rows that now pass validation to their table, and return the result for every row."""
    for dimension, key in spec.foreign_keys.items():
        quarantined = lookup(
            quarantined,
            change.read(rejected_table(dimension)).selectExpr(
                key, f"true AS held_{key}"
            ),
            key,
            "left",
        )
    violation_sql = first_violation_sql(
        spec, {key: f"held_{key}" for key in spec.foreign_keys.values()}
    )
    checked = materialize_as_parquet(
        quarantined.selectExpr(*spec.columns, "change_no", f"{violation_sql} AS fault")
    )
    if not (released := checked.filter("fault IS NULL")).isEmpty():
        change.append(spec.name, conform_to_schema(released, spec.stored_types))
    change.replace(
        rejected_table(spec.name),
        checked.filter("fault IS NOT NULL").select(*spec.columns, "fault.*"),
    )
    return checked.selectExpr(
        f"'{spec.name}' AS table_name",
        f"bigint({spec.key}) AS sk",
        "change_no",
        "fault IS NULL AS released",
        "fault.*",
        f"CAST(IF(fault IS NULL, {spec.amount or 'NULL'}, NULL) AS decimal(12,2)) AS amount_pln",
    )
