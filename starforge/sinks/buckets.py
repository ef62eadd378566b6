"""Parquet tables bucketed by a join key, so that Spark can join on that key without shuffling them."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starforge.files import Folder
from starforge.sinks import catalog


class BucketedTable:
    """A bucketed Parquet table. The bucket count is fixed at creation to the number of shuffle partitions."""

    def __init__(
        self, spark: SparkSession, folder: str, types: Mapping[str, str], key: str
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._types = types
        self._key = key
        if not self._folder.has("_buckets"):
            self._folder.publish_text(
                "_buckets", spark.conf.get("spark.sql.shuffle.partitions")
            )
        self._buckets = int(self._folder.read_text("_buckets"))

    def append(self, df: DataFrame) -> None:
        """Append `df`, writing one file per bucket."""
        with self._declared() as table_name:
            df.select(*self._types).repartition(
                self._buckets, self._key
            ).write.insertInto(table_name)

    def read(self) -> DataFrame:
        with self._declared() as table_name:
            return self._spark.table(table_name)

    @contextmanager
    def _declared(self) -> Iterator[str]:
        """Temporarily register the folder as a table, since Spark only reads bucketing metadata from the catalog."""
        database = self._spark.catalog.currentDatabase()
        table_name = f"starforge_{uuid.uuid4().hex}"
        bucket_clause = f"CLUSTERED BY ({self._key}) INTO {self._buckets} BUCKETS"
        catalog.create_table(
            self._spark,
            database,
            table_name,
            self._types,
            self._folder.path,
            bucket_clause,
        )
        try:
            yield table_name
        finally:
            catalog.drop_table(self._spark, database, table_name)
