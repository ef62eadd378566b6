"""Shared streaming utilities: sources, state store configuration and an exactly-once sink.

Rows can arrive arbitrarily late and must never be dropped, so no stream uses a watermark. State therefore
grows with the number of distinct keys, and is kept on disk in RocksDB unless the session overrides this.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starforge.session import materialize, scratch_folder, set_if_unset
from starforge.sinks.buckets import BucketedTable
from starforge.sinks.store import Change, TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import LAYOUTS, ROW_NO

MAX_BATCH_BYTES = 64 * 2**30
REPLAY_BATCHES = 3
# Rows are first deduplicated within this many salted groups, so that no single task receives every copy of a row.
_NUM_SALTS = 64

_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_stream(
    extracts: Extracts, name: str, store: TableStore, inbox: str | None
) -> DataFrame:
    """Read an extract as a stream using its declared schema.

    If `inbox` is set, read the Parquet files that land in `INBOX/NAME`. Otherwise, replay the extract once
    in a few micro-batches, each containing rows from across its full history.
    """
    layout = LAYOUTS[name]
    reader = store.spark.readStream.schema(layout.schema).option(
        "recursiveFileLookup", True
    )
    if inbox:
        # By default, Spark skips files that are over a week older than the newest one it has seen.
        return reader.options(
            maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
        ).parquet(f"{inbox}/{name}")
    replay_table = f"replayed_{name}"
    if replay_table not in store:
        df = extracts[name]
        parallelism = store.spark.sparkContext.defaultParallelism
        store.save(
            replay_table, df.repartition(REPLAY_BATCHES * parallelism, df.columns[0])
        )
    num_files = len(store.read(replay_table).inputFiles())
    return reader.option(
        "maxFilesPerTrigger", max(1, ceil(num_files / REPLAY_BATCHES))
    ).parquet(store.paths(replay_table)[0])


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first appears. Nulls compare equal."""
    partially_deduped = stream.select(
        *columns, pmod(F.hash(ROW_NO), lit(_NUM_SALTS)).alias("salt")
    ).distinct()
    return partially_deduped.drop("salt").distinct()


def write_bucketed(df: DataFrame, join_key: str) -> DataFrame:
    """Write the static side of a join bucketed by its join key, so that only the micro-batches are shuffled."""
    table = BucketedTable(
        df.sparkSession,
        scratch_folder(df.sparkSession, "static"),
        dict(df.dtypes),
        join_key,
    )
    table.append(df)
    return table.read()


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    table: str,
    write_batch: Callable[[Change, DataFrame], None],
) -> DataFrame:
    """Process all available input with one commit per micro-batch, and return the stored table.

    Each commit records its batch ID, so a batch that Spark replays after a restart is not written twice.
    """
    batch_id_key = f"{table}_batch"
    if table in store and batch_id_key not in store.marks:
        raise ValueError(
            f"{table} in {store.root} was not written by this stream, whose state would not know its rows"
        )
    # AQE is disabled for stateful batches. Unioning them onto an empty DataFrame from this session re-enables it.
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    )
    empty_df = store.spark.range(0).select(*null_columns).filter("false")

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(batch_id_key, -1):
            # A replayed batch must still be computed, or its state would not be saved.
            return batch.write.format("noop").mode("append").save()
        with store.change() as change:
            write_batch(change, empty_df.union(materialize(batch)))
            change.marks[batch_id_key] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    start(writer, store, table).awaitTermination()
    if table not in store:
        with store.change() as change:
            write_batch(change, empty_df)
            change.marks[batch_id_key] = -1
    return store.read(table)


def start(writer: DataStreamWriter, store: TableStore, name: str) -> StreamingQuery:
    """Start a query that stops after processing all available input, checkpointing under the store's root."""
    set_if_unset(store.spark, _STATE_OPTIONS)
    return (
        writer.option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
