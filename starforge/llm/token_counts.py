"""Exact token counting with a finite-state tokenizer, parallelized across tasks for long texts.

Each text is split into chunks at fixed offsets, even mid-word. Each chunk becomes a state map, which gives the
emitted token count and exit state for any transducer entry state. Map composition is associative, so a prefix
scan yields the cumulative token count at the end of each chunk.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    count_if,
    element_at,
    inline,
    octet_length,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from starforge.llm.corpus import fingerprint, valid_utf8_text
from starforge.llm.tasks import batched_udf, share
from starforge.llm.transducer import IDLE, CountingTransducer

Item = TypeVar("Item")

_STATE_MAP_SCHEMA = "struct<head: string, emitted: long, exit: string>"


class StateMap(NamedTuple):
    """A mapping from entry state to token count and exit state, stored without enumerating the states.

    A space resets every state to idle, so only `head`, the text up to the first space, depends on the entry
    state. The rest of the chunk always emits `emitted` tokens and ends in `exit`. If `exit` is None, `head`
    holds the entire chunk, which either has no space or has not been processed yet.
    """

    head: str
    emitted: int = 0
    exit: str | None = None


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes`, `n_tokens` and `chunk_ends` (cumulative tokens after each chunk).

    Null or empty text has zero tokens. Every input row produces a result, including duplicates and null IDs. Empty
    input returns an empty result. Other columns are ignored. The totals do not depend on `chunk_chars`.
    """
    spark = docs.sparkSession
    machine_bc = share(spark, CountingTransducer(tokenizer_path))
    split_udf = batched_udf(
        spark,
        lambda text: _split_into_chunks(machine_bc.value, text, chunk_chars),
        f"array<{_STATE_MAP_SCHEMA}>",
    )
    read_chunk_udf = batched_udf(
        spark,
        lambda chunk: read_chunk(machine_bc.value, StateMap(**chunk)),
        _STATE_MAP_SCHEMA,
    )
    prefix_scan_udf = batched_udf(
        spark,
        lambda state_maps: _chunk_ends(machine_bc.value, state_maps),
        "array<long>",
    )

    # Include the partition ID in the key so that duplicates of a row are not all shuffled to a single task.
    key_cols = ["doc_id", "text_print", "partition", "n_bytes"]
    chunks_df = docs.select(
        "doc_id",
        fingerprint("text").alias("text_print"),
        spark_partition_id().alias("partition"),
        octet_length(valid_utf8_text()).cast("long").alias("n_bytes"),
        split_udf(valid_utf8_text()).alias("maps"),
    ).select(*key_cols, posexplode("maps").alias("chunk", "map"))
    state_maps_df = chunks_df.repartition(*key_cols, "chunk").withColumn(
        "map", read_chunk_udf("map")
    )
    grouped_df = state_maps_df.groupBy(*key_cols).agg(
        sort_array(collect_set(struct("chunk", "map"))).alias("maps"),
        count_if(col("chunk") == 0).cast("int").alias("copies"),
    )
    counts_df = grouped_df.withColumn("chunk_ends", prefix_scan_udf(col("maps.map")))
    result_struct = struct(
        "doc_id",
        "n_bytes",
        element_at("chunk_ends", -1).alias("n_tokens"),
        "chunk_ends",
    )
    return counts_df.select(inline(array_repeat(result_struct, "copies")))


def read_chunk(machine: CountingTransducer, chunk: StateMap) -> StateMap:
    """Count the tokens after the first space and return an equivalent state map with the shortest possible head."""
    if chunk.exit is not None or " " not in chunk.head:
        return chunk
    head, *runs, tail = chunk.head.split(" ")
    state, emitted = machine.walk(IDLE, tail)
    return StateMap(head + " ", machine.count_runs(runs) + emitted, state)


def compose(machine: CountingTransducer, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive chunks."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    state, emitted = machine.walk(first.exit, second.head)
    return StateMap(
        first.head, first.emitted + emitted + second.emitted, second.exit or state
    )


def prefix_scan(
    items: Sequence[Item], combine: Callable[[Item, Item], Item]
) -> list[Item]:
    """Compute the inclusive prefix scan of `items` using a logarithmic-depth tree (Ladner and Fischer, 1980)."""
    prefixes = list(items)
    if len(items) > 1:
        prefixes[1::2] = prefix_scan(
            list(map(combine, items[::2], items[1::2])), combine
        )
        prefixes[2::2] = map(combine, prefixes[1::2], items[2::2])
    return prefixes


def _split_into_chunks(
    machine: CountingTransducer, text: str, chunk_chars: int
) -> list[StateMap]:
    """Split a text into chunks, processing the first eagerly so that most text is never shuffled."""
    # Pad with spaces to start the transducer in its idle state and flush the last word.
    padded = f" {machine.normalize(text)} "
    first, *rest = (
        StateMap(padded[start : start + chunk_chars])
        for start in range(0, len(padded), chunk_chars)
    )
    return [read_chunk(machine, first), *rest]


def _chunk_ends(machine: CountingTransducer, state_maps: list[dict]) -> list[int]:
    prefixes = prefix_scan(
        [StateMap(**fields) for fields in state_maps], partial(compose, machine)
    )
    return [prefix.emitted for prefix in prefixes]
