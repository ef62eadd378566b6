from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from starforge import TableStore
from starforge.session import checkpoint_folder
from starforge.sinks import store as store_module
from starforge.warehouse.upkeep import compact_tables, unused_folders
from tests.compare import data_file_mtimes, sorted_rows


def test_commit_is_atomic(spark, target):
    store = TableStore(spark, target)
    store.save_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("a", spark.range(10))
        txn.marks["progress"] = 1 / 0
    for reader in (store, TableStore(spark, target)):
        assert (reader.read("a").count(), reader.read("b").count(), reader.marks) == (
            1,
            2,
            {},
        )


def test_overwrite_does_not_affect_existing_files_or_readers(spark, target):
    snapshot_df = TableStore(spark, target).save("a", spark.range(3))
    mtimes_before = data_file_mtimes(target)
    assert TableStore(spark, target).save("a", spark.range(5)).count() == 5
    assert snapshot_df.count() == 3
    assert mtimes_before.items() <= data_file_mtimes(target).items()


def test_second_concurrent_writer_fails(spark, target):
    first_writer = TableStore(spark, target)
    second_writer = TableStore(spark, target)
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("a", spark.range(2))
    assert TableStore(spark, target).read("a").count() == 1


def test_store_opens_at_latest_commit(spark, target):
    store = TableStore(spark, target)
    for version in range(1, 40):
        with store.change() as txn:
            txn.marks["number"] = version
        assert TableStore(spark, target).marks == {"number": version}


def test_appends_match_columns_by_name(spark, target):
    store = TableStore(spark, target)
    store.save("a", spark.sql("SELECT 1L AS id, 'x' AS label"))
    with store.change() as txn:
        txn.append("a", spark.sql("SELECT 'y' AS label, true AS extra, 2 AS id"))
    assert sorted_rows(store.read("a")) == [(1, "x"), (2, "y")]


def test_upserts_are_applied_in_order_and_compacted(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    store = TableStore(spark, target)
    for step in range(5):
        with store.change() as txn:
            txn.upsert(
                "a",
                spark.range(step, step + 2).selectExpr("id", f"{step} AS step"),
                ["id"],
            )
        assert sorted_rows(store.read("a")) == [
            (key, min(key, step)) for key in range(step + 2)
        ]
        assert len(store.paths("a")) <= 3


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, target):
    store = TableStore(spark, target)
    days = [date(2017, 1, day) for day in (1, 2, 3)]
    df = spark.createDataFrame(
        [(day, 0) for day in [*days, None]], "day date, version int"
    )
    store.save("a", df, ["day"])
    with store.change() as txn:
        txn.replace_partitions(
            "a", df.filter("day(day) != 2").selectExpr("day", "1 AS version"), days[:2]
        )
    assert sorted_rows(store.read("a")) == [(None, 0), (days[0], 1), (days[2], 0)]


def test_compaction_rewrites_fragmented_tables_and_leaves_old_folders_unused(
    spark, target
):
    store = TableStore(spark, target)
    store.save_all({"a": spark.range(2), "b": spark.range(2)})
    with store.change() as txn:
        txn.upsert("a", spark.range(1, 3), ["id"])
    assert unused_folders(spark, target).isEmpty()
    ((name, folder),) = compact_tables(spark, target).collect()
    assert (name, sorted_rows(spark.read.parquet(folder))) == ("a", [(0,), (1,), (2,)])
    assert [
        row.folder for row in unused_folders(spark, target).collect()
    ] == store.paths("a")


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(LookupError, match="no table nothing"):
        TableStore(spark, target).read("nothing")
    assert not Path(target).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(stub_session)
