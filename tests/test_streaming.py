"""Test that streaming results match batch results despite late data and failures before or after a commit."""

import os
import time
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starforge import TableStore
from starforge.sqltext import sql_for, with_dependency_ctes
from starforge.streaming import orders, tables, totals
from starforge.warehouse.tables import dim_location
from tests.compare import assert_matches_sql, sorted_rows

STREAMS = {
    tables.stream_fact_payment: ["raw_payments"],
    orders.stream_order_files: ["order_files"],
    orders.stream_order_payments: ["raw_payments", "raw_orders"],
    totals.stream_daily_sales: ["raw_order_items"],
    totals.stream_review_scores: ["raw_reviews"],
}


def land_half(source: str, inbox: Path, extract_names: list[str], newer: bool) -> None:
    """Write the newer or older half of each extract to the inbox, backdating the older half's modification time."""
    for name in extract_names:
        table = pq.read_table(f"{source}/{name}.parquet")
        table = table.sort_by(table.column_names[0])
        half = (
            table.slice(len(table) // 2) if newer else table.slice(0, len(table) // 2)
        )
        (inbox / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(half, inbox / name / f"{newer}.parquet")
        if not newer:
            last_year = time.time() - 365 * 86400
            os.utime(inbox / name / f"{newer}.parquet", (last_year, last_year))


@contextmanager
def stopping(after_commit: bool):
    """Fail the next micro-batch just before or just after it commits."""
    original_change = TableStore.change

    @contextmanager
    def failing_change(store):
        with original_change(store) as txn:
            yield txn
            is_micro_batch = txn.marks != store.marks
            if is_micro_batch and not after_commit:
                raise InterruptedError
        if is_micro_batch:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(TableStore, "change", failing_change)
        yield


def run_with_restarts(spark, job, extract_names, source, target, inbox):
    """Yield the table after the newer half, then after the late older half, failing and restarting once for each."""
    for newer in (True, False):
        land_half(source, inbox, extract_names, newer)
        with stopping(after_commit=newer):
            job(spark, source, target, inbox=str(inbox))
        yield job(spark, source, target, inbox=str(inbox))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_rows_are_processed_exactly_once(spark, messy, target, tmp_path, job):
    _, final_df = run_with_restarts(
        spark, job, STREAMS[job], messy, target, tmp_path / "inbox"
    )
    assert_matches_sql(final_df, sql_for(job.__name__), messy)
    if job is orders.stream_order_files:
        rejected_sql = "SELECT file_no, record_no, reason FROM order_file_records WHERE reason IS NOT NULL"
        rejected_df = spark.read.parquet(f"{target}/{orders.REJECTED_RECORDS}").drop(
            "record"
        )
        assert_matches_sql(rejected_df, with_dependency_ctes(rejected_sql), messy)


def assert_is_location_dimension(df, source):
    assert_matches_sql(
        df.drop("geo_sk"),
        with_dependency_ctes("SELECT * EXCLUDE (geo_sk) FROM dim_location"),
        source,
    )
    assert_matches_sql(
        df.select("geo_sk"),
        with_dependency_ctes("SELECT geo_sk FROM dim_location"),
        source,
    )


def test_location_keys_are_gapless_and_stable(spark, messy, target, tmp_path):
    inbox = tmp_path / "inbox"
    initial_df, final_df = run_with_restarts(
        spark, tables.stream_dim_location, ["raw_geolocation"], messy, target, inbox
    )
    assert_is_location_dimension(final_df, messy)
    assert sorted_rows(
        final_df.filter(f"geo_sk <= {initial_df.count()}")
    ) == sorted_rows(initial_df)


def test_replay_uses_multiple_batches_and_is_idempotent(spark, messy, target):
    for _ in range(2):
        assert_is_location_dimension(
            tables.stream_dim_location(spark, messy, target), messy
        )
        assert TableStore(spark, target).marks == {"dim_location_batch": 2}


def test_stream_rejects_table_written_by_another_job(spark, messy, target):
    dim_location(spark, messy, target)
    with pytest.raises(ValueError, match="not written by this stream"):
        tables.stream_dim_location(spark, messy, target)
