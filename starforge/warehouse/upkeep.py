"""Table maintenance jobs. For these jobs, `source` is the store's root folder."""

from pyspark.sql import DataFrame, SparkSession

from starforge.sinks.store import TableStore


def compact_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compact each table fragmented across folders by appends or upserts into a single plain folder."""
    store = TableStore(spark, source)
    fragmented = [name for name in store.tables if len(store.paths(name)) > 1]
    with store.change() as change:
        for name in fragmented:
            change.compact(name)
    return spark.createDataFrame(
        [(name, *store.paths(name)) for name in fragmented],
        "table_name string, folder string",
    )


def unused_folders(spark: SparkSession, source: str) -> DataFrame:
    """List orphaned folders from replaced tables and aborted runs. They are safe to delete while no job is writing."""
    return spark.createDataFrame(
        [(path,) for path in TableStore(spark, source).unused_paths()], "folder string"
    )
