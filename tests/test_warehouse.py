from pathlib import Path

import pytest

from starforge import TableStore
from starforge.quality.constraints import (
    PrimaryKeyError,
    encode_rejection_flag,
    validate,
)
from starforge.reports.payments import payments_by_quarter
from starforge.schema import table_specs
from starforge.sinks import catalog
from starforge.warehouse import resume, tables
from starforge.warehouse.marts import export_item_mart
from tests.compare import sorted_rows
from tests.extracts import CLEAN_EXTRACTS, DAY, numbered, write_extracts


def fail_after_writing(patch, table_name):
    original_write = resume.write_verdict

    def write_and_fail(txn, validation_result, prefix):
        original_write(txn, validation_result, prefix)
        if validation_result.spec.name == table_name:
            raise InterruptedError

    patch.setattr(resume, "write_verdict", write_and_fail)


def test_refresh_restarts_when_extracts_change(spark, tmp_path, target, monkeypatch):
    source = write_extracts(tmp_path / "source", **CLEAN_EXTRACTS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_writing(patch, "fact_order_item")
        resume.resume_refresh(spark, source, target)
    write_extracts(
        Path(source),
        **CLEAN_EXTRACTS
        | {"raw_sellers": numbered(("t", 2, "vila", "RJ"), ("s", 2, "vila", "RJ"))}
    )
    report = {
        row.table_name: row
        for row in resume.resume_refresh(spark, source, target).collect()
    }
    assert (
        report["dim_seller"].loaded_rows,
        report["fact_review"].finished_in_run,
    ) == (2, 1)


def test_fact_uses_surrogate_keys_from_stored_dimensions(spark, tmp_path, target):
    customers = numbered(("x", "u", 1, "a", "SP"), ("c", "u", 1, "a", "SP"))
    tables.dim_customer(
        spark, write_extracts(tmp_path / "earlier", raw_customers=customers), target
    )
    assert (
        tables.fact_review(
            spark, write_extracts(tmp_path / "later", **CLEAN_EXTRACTS), target
        )
        .first()
        .customer_sk
        == 2
    )
    assert set(TableStore(spark, target).tables) == {
        "dim_customer",
        "dim_date",
        "fact_review",
    }


@pytest.mark.parametrize("keys", [[1, 1, 3], [1, 2, 4], [0, 1, 2], [1, 2, None]])
def test_invalid_primary_key_raises(spark, keys):
    statuses_df = spark.createDataFrame(
        [(key, "new") for key in keys], "status_sk int, status string"
    )
    with pytest.raises(PrimaryKeyError):
        validate(statuses_df, table_specs()["dim_order_status"], {})


def test_foreign_keys_to_rejected_or_missing_rows_are_orphans(spark):
    def validate_rows(name, rows, dimensions):
        spec = table_specs()[name]
        return validate(spark.createDataFrame(rows, spec.columns), spec, dimensions)

    dimensions = {
        "dim_customer": validate_rows(
            "dim_customer", [(1, "c", "1", "a", "SP"), (2, "d", "1", "a", "long")], {}
        ),
        "dim_date": validate_rows(
            "dim_date", [(1, DAY.date(), 1, 1, "", 1, "", "", 1)], {}
        ),
    }
    flagged_df = encode_rejection_flag(
        dimensions["dim_customer"].rows, table_specs()["dim_customer"]
    )
    customer_keys = [key for key, in sorted_rows(flagged_df.select("customer_sk"))] + [
        2 * 3
    ]
    reviews = [
        (key, "r", "o", customer_key, 2 * 1, 5, 2, 0.0)
        for key, customer_key in enumerate(customer_keys, 1)
    ]
    rejected_df = (
        validate_rows("fact_review", reviews, dimensions)
        .rejected()
        .select("customer_sk", "reason")
    )
    assert sorted_rows(rejected_df) == [(2, "orphan"), (3, "orphan")]


def test_managed_table_is_never_dropped(spark):
    spark.range(1).write.saveAsTable("default.someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, "default", "someone_elses")
    assert spark.table("default.someone_elses").count() == 1
