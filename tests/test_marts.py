"""Test that the order summary's parallelism scales with row count."""

from starforge.sqltext import sql_for
from starforge.warehouse import marts
from tests.compare import assert_matches_sql
from tests.extracts import read_rows


def test_summary_scales_partitions_with_row_count_and_preserves_session_config(
    spark, messy, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    num_tasks = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(
        marts,
        "SUMMARY_TASK_ROWS",
        len(read_rows(messy, "raw_order_items")) // num_tasks,
        raising=False,
    )
    conf_before = spark.conf.getAll
    summary_df = marts.order_summary(spark, messy)
    assert len(summary_df.inputFiles()) >= num_tasks
    assert spark.conf.getAll == conf_before
    assert_matches_sql(summary_df, sql_for("order_summary"), messy)
