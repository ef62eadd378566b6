"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to a permanent slot, and a small persisted map assigns slots to shards. When the corpus or the
shard count changes, the map is rebalanced and saved as a new version, and only the reassigned slots move.

The hash covers both `doc_id` and text, so null IDs and duplicate texts do not cause skew. Duplicate rows do share
a slot and get consecutive positions. Null text is treated as empty. Empty input returns an empty result and a map
that distributes the slots evenly.
"""

import heapq
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    xxhash64,
)

from starforge.files import Folder
from starforge.llm.corpus import valid_utf8_text
from starforge.session import scratch_folder, materialize_as_parquet

# Per-record overhead in a shard, for the ID and length fields.
HEADER_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    owners: list[int]

    def shard_of(self, virtual_slot: Column) -> Column:
        return _array_lookup(self.owners, virtual_slot).cast("int")


class SlotMapStore:
    """Stores every version of a slot map in a directory. Versions start at 1 and are immutable."""

    def __init__(self, spark: SparkSession, map_dir: str) -> None:
        self._folder = Folder(spark, map_dir)

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(f"slots-{version}.json")))

    def latest(self) -> SlotMap | None:
        versions = [
            int(path.rpartition("-")[2].removesuffix(".json"))
            for path in self._folder.find("slots-*.json")
        ]
        return self.read(max(versions)) if versions else None

    def rebalance(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float
    ) -> SlotMap:
        """Return the latest map if it balances `slot_bytes`; otherwise save and return a rebalanced version."""
        current = self.latest() or SlotMap(0, 0, [-1] * len(slot_bytes))
        if len(current.owners) != len(slot_bytes):
            raise ValueError(
                f"{self._folder.path} maps {len(current.owners)} slots, and that number cannot change"
            )
        owners = _rebalance_slots(current.owners, slot_bytes, n_shards, tolerance)
        if (n_shards, owners) == (current.shards, current.owners):
            return current
        updated = SlotMap(current.version + 1, n_shards, owners)
        self._folder.publish_text(
            f"slots-{updated.version}.json", json.dumps(asdict(updated))
        )
        return updated


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str | None = None,
    slots: int = 16_384,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard`, `position` and `map_version`.

    Positions are zero-based and contiguous within a shard. `map_dir` holds the slot maps and defaults to a new
    directory. The latest map is rebalanced when a shard deviates from the mean size by more than `tolerance`. Set
    `slots` to allow at least a few dozen per shard at the largest expected shard count. Other columns are ignored.
    """
    if not 0 < n_shards <= slots:
        raise ValueError(f"shards must be between 1 and the number of slots, {slots}")
    spark = docs.sparkSession
    records_df = materialize_as_parquet(
        docs.select(
            "doc_id",
            (octet_length(valid_utf8_text()).cast("long") + HEADER_BYTES).alias("size"),
            crc32(valid_utf8_text()).alias("text_crc32"),
            virtual_slot(slots).alias("virtual_slot"),
        )
    )
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    for slot, n_bytes, n_rows in (
        records_df.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = n_bytes, n_rows
    slot_map = SlotMapStore(
        spark, map_dir or scratch_folder(spark, "slot_maps")
    ).rebalance(slot_bytes, n_shards, tolerance)

    # Number rows within each slot and add the slot's offset in its shard, so no task has to sort a whole shard.
    shard_rows, slot_offsets = [0] * n_shards, []
    for shard, n_rows in zip(slot_map.owners, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    slot = col("virtual_slot")
    index_in_slot = (
        row_number().over(
            Window.partitionBy(slot).orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    return records_df.withColumns(
        {
            "shard": slot_map.shard_of(slot),
            "position": _array_lookup(slot_offsets, slot) + index_in_slot,
            "map_version": lit(slot_map.version),
        }
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write all columns to a new directory as Parquet partitioned by `shard`, replacing any existing `shard` column."""
    sharded_df = docs.withColumn(
        "shard", slot_map.shard_of(virtual_slot(len(slot_map.owners)))
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def virtual_slot(slots: int) -> Column:
    return pmod(
        xxhash64(col("doc_id").cast("long"), valid_utf8_text()), lit(slots)
    ).cast("int")


def _array_lookup(values: Sequence[int], index: Column) -> Column:
    return get(split(lit(",".join(map(str, values))), ",").cast("array<bigint>"), index)


def _rebalance_slots(
    current_owners: Sequence[int],
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Reassign slots from removed shards, and excess slots from overloaded ones, to the least-loaded shards."""
    owners = {
        slot: shard
        for slot, shard in enumerate(current_owners)
        if 0 <= shard < n_shards
    }
    loads = [0] * n_shards
    for slot, shard in owners.items():
        loads[shard] += slot_bytes[slot]
    mean_load = sum(slot_bytes) / n_shards
    slots_by_size_desc = sorted(
        (slot for slot, size in enumerate(slot_bytes) if size),
        key=lambda slot: -slot_bytes[slot],
    )

    if any(abs(load - mean_load) > tolerance * mean_load for load in loads):
        for slot in slots_by_size_desc:
            if slot in owners and loads[owners[slot]] - slot_bytes[slot] >= mean_load:
                loads[owners.pop(slot)] -= slot_bytes[slot]
    owners |= _assign_to_least_loaded(
        {slot: slot_bytes[slot] for slot in slots_by_size_desc if slot not in owners},
        loads,
    )

    # Use empty slots to balance the slot count per shard, which determines how the shards will grow.
    slot_counts = Counter(owners.values())
    empty_slots = {slot: 1 for slot in range(len(current_owners)) if slot not in owners}
    owners |= _assign_to_least_loaded(
        empty_slots, [slot_counts[shard] for shard in range(n_shards)]
    )
    return [owners[slot] for slot in range(len(current_owners))]


def _assign_to_least_loaded(
    weights: dict[int, int], loads: Sequence[int]
) -> dict[int, int]:
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    owners = {}
    for slot, weight in weights.items():
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weight, owners[slot]))
    return owners
