from collections import Counter, defaultdict
from zlib import crc32

import pytest

from starforge.llm.queries import document_shards
from starforge.llm.sharding import SlotMapStore, assign_shards, write_shards
from tests.llm.corpora import executed_plan, table, with_conflicting_columns


def corpus(spark, n_docs):
    """Build a skewed corpus in which a third of the rows have the same text."""
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "repeat('x', IF(id % 3 = 0, 500, int(id * 7 % 900))) AS text"
    )


def assert_balanced_and_gapless(rows, n_shards, position="position"):
    sizes, positions = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        positions[row.shard].append(row[position])
    assert sorted(sizes) == list(range(n_shards))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def test_query_balances_forty_shards_without_python_udfs(spark, realistic):
    assigned = document_shards(spark, realistic)
    assert_balanced_and_gapless(assigned.collect(), 40, position="slot")
    assert not any(
        node in executed_plan(assigned)
        for node in ("Python", "SinglePartition", "ExistingRDD")
    )


def test_adding_shard_updates_slot_map_and_moves_rows_only_to_new_shard(spark, target):
    docs = corpus(spark, 9000)
    store = SlotMapStore(spark, target)
    before = {
        row.doc_id: row for row in assign_shards(docs, 9, target, slots=2048).collect()
    }
    assert (
        assign_shards(docs.repartition(5), 9, target, slots=2048).first().map_version
        == 1
    )
    after = assign_shards(docs, 10, target, slots=2048).collect()
    assert_balanced_and_gapless(after, 10)
    moved = [row for row in after if row.shard != before[row.doc_id].shard]
    assert {row.shard for row in moved} == {9}
    assert all(row.virtual_slot == before[row.doc_id].virtual_slot for row in after)
    initial_map = store.read(1)
    assert (initial_map.shards, store.latest().version) == (9, 2)
    assert all(
        initial_map.owners[row.virtual_slot] == row.shard for row in before.values()
    )


def test_rebalances_with_fewer_shards_and_larger_corpus(spark, target):
    assign_shards(corpus(spark, 300), 8, target, slots=2048)
    assert_balanced_and_gapless(
        assign_shards(corpus(spark, 9000), 5, target, slots=2048).collect(), 5
    )
    with pytest.raises(ValueError, match="cannot change"):
        assign_shards(corpus(spark, 10), 5, target, slots=1024)


def test_written_shards_match_assignments(spark, target):
    docs = corpus(spark, 200)
    assigned = assign_shards(docs, 4, f"{target}/maps").select("doc_id", "shard")
    write_shards(
        docs, SlotMapStore(spark, f"{target}/maps").latest(), f"{target}/shards"
    )
    written = spark.read.parquet(f"{target}/shards").select("doc_id", "shard")
    assert sorted(written.collect()) == sorted(assigned.collect())


def test_handles_edge_case_rows(spark):
    rows = [(1, "é"), (1, "é"), (None, None), (2, ""), (3, "y" * 3_000_000)]
    assigned = assign_shards(
        with_conflicting_columns(
            table(spark, rows), "size shard position virtual_slot"
        ),
        2,
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()) + 16, crc32((text or "").encode()))
        for doc_id, text in rows
    ]
    assert Counter(row[:3] for row in assigned) == Counter(expected)
    assert sorted((row.shard, row.position) for row in assigned) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_distributes_slots_evenly_for_empty_input(spark, target):
    assert assign_shards(table(spark, []), 4, target, slots=64).isEmpty()
    assert Counter(SlotMapStore(spark, target).latest().owners) == dict.fromkeys(
        range(4), 16
    )
