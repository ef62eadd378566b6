"""A resumable full refresh that checkpoints each finished table, so that a restart does not redo hours of work.

Finished tables are staged under pending names, and the final commit renames them all. The previous warehouse
stays intact until the new one is complete. Partial output is not referenced by any commit and is never read.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starforge.parallel import run_concurrently
from starforge.plans.star import BuiltStar
from starforge.quality.constraints import StarValidator
from starforge.schema import DIMENSIONS, FACTS, TABLES, rejected_table
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import WAREHOUSE_EXTRACTS
from starforge.warehouse.refresh import (
    declare,
    mark_refreshed,
    per_table,
    stored_totals,
    write_verdict,
)
from starforge.warehouse.tables import report_unreadable_responses

PENDING_PREFIX = "pending_"
# Facts need the pre-validation dimensions, which include rejected rows and unrounded rates.
_BUILT_PREFIX = "built_"
_RUN_KEY = "refresh_run"
_FINISHED_PREFIX = "refresh_finished_"


def resume_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Refresh the warehouse, resuming an unfinished refresh of the same extracts if there is one.

    Returns the control totals, with the number of the run that finished each table.
    """
    return continue_refresh(
        Extracts(spark, source), TableStore(spark, target), settings, database
    )


def continue_refresh(
    extracts: Extracts,
    store: TableStore,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Load the tables not yet marked as finished, then publish all ten."""
    inputs = f"{extracts.describe(*WAREHOUSE_EXTRACTS)} {settings}"
    run_number = _begin_run(store, hashlib.sha256(inputs.encode()).hexdigest())
    unfinished = [name for name in TABLES if _FINISHED_PREFIX + name not in store.marks]
    reused_dims = {
        name: store.read(_BUILT_PREFIX + name)
        for name in DIMENSIONS
        if name not in unfinished
    }
    validator = StarValidator(
        BuiltStar(extracts.parse_whole("raw_orders"), settings, given=reused_dims)
    )

    def stage_table(name: str) -> None:
        """Write a table under its pending name and mark it as finished in the same commit."""
        with store.change() as change:
            write_verdict(change, validator.verdict(name), PENDING_PREFIX)
            if name in DIMENSIONS:
                change.replace(_BUILT_PREFIX + name, validator.star[name])
            change.marks[_FINISHED_PREFIX + name] = run_number

    for step in (DIMENSIONS, *([fact] for fact in FACTS)):
        run_concurrently(
            store.spark, stage_table, [name for name in step if name in unfinished]
        )

    with store.change() as change:
        for name in (*TABLES, *map(rejected_table, TABLES)):
            change.rename(PENDING_PREFIX + name, name)
        for name in DIMENSIONS:
            del change.tables[_BUILT_PREFIX + name]
        report_unreadable_responses(change, extracts)
        run_by_table = {
            name: change.marks.pop(_FINISHED_PREFIX + name) for name in TABLES
        }
        del change.marks[_RUN_KEY]
        mark_refreshed(change)
    declare(store, validator.star.specs, database)
    return stored_totals(store, validator.star.specs).withColumn(
        "finished_in_run", per_table(run_by_table).cast("int")
    )


def _begin_run(store: TableStore, inputs: str) -> int:
    """Record this run and return its number. Checkpoints from different extracts or settings are invalidated."""
    previous_run = store.marks.get(_RUN_KEY, {})
    run_number = (
        previous_run["number"] + 1 if previous_run.get("inputs") == inputs else 1
    )
    with store.change() as change:
        change.marks[_RUN_KEY] = {"inputs": inputs, "number": run_number}
        if run_number == 1:
            for name in TABLES:
                change.marks.pop(_FINISHED_PREFIX + name, None)
    return run_number
