"""Near-duplicate document detection using bottom-k sketches with a single hash function.

1. Deduplicate identical texts into one node, whose sketch holds its k smallest shingle hashes.
2. Build an inverted index from sketch values to nodes. A common phrase would match half the corpus, so each key
   also includes the next values in the sketch. Near-duplicates share at least one such run of values.
3. Combine posting lists with the same minimum node into a candidate group, which is processed by one task or split
   into blocks across several. Each task computes pairwise overlap from single-value posting lists, estimates
   similarity from the sketch of each pair's union, and verifies passing pairs against their full shingle sets.
   It emits only a spanning forest of the resulting edges.
4. Regroup multi-block groups that are still disconnected, such as documents that share a single passage, by their
   rarest shingles. This separates nodes that cannot match. Then repeat step 3.
5. In groups that still have multiple blocks and components, compare the nodes outside the largest component with
   every block. This keeps the cost of a large group close to linear without missing any cross-block edges.

Null texts and texts without words never match. Repeated rows are treated as ordinary duplicates, and each gets an
output row. A null `doc_id` becomes the component id only if no member has an id. Empty input gives empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    struct,
)

from starforge.llm.corpus import (
    fingerprint,
    join_keys,
    unique_column_name,
    valid_utf8_text,
)
from starforge.llm.sketches import Similarity, Tile
from starforge.llm.tasks import batched_udf
from starforge.operators.components import connected_components
from starforge.operators.lookups import lookup
from starforge.session import materialize_as_parquet

# Shingle budget per block. Applied alongside the document limit to bound task memory.
BLOCK_SHINGLES = 400_000


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = 256
) -> DataFrame:
    """Return `doc_id`, `text_print`, `n_shingles`, `component_id` and `kept` for each row, ignoring other columns.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if it equals `doc_id`.
    `block_docs` sets how many documents a task compares at a time and does not affect the result.
    """
    nodes = materialize_as_parquet(_sketch_distinct_texts(docs, similarity))
    members = materialize_as_parquet(_build_candidate_groups(nodes, similarity))
    candidates = materialize_as_parquet(
        nodes.drop("sketch").join(members, "node", "left_semi")
    )
    texts = materialize_as_parquet(_fetch_candidate_texts(candidates, docs))
    merged_groups = _merge_overlapping_groups(members, similarity).join(
        candidates.select("node", "n_shingles"), "node"
    )
    blocks = materialize_as_parquet(
        _assign_blocks(merged_groups.withColumn("component", col("node")), block_docs)
    )
    labels = _label_components(blocks, texts, similarity, block_docs)

    labelled_nodes = candidates.join(labels, "node")
    min_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("lowest_id")
    )
    groups = nodes.join(
        lookup(labels, min_ids, "component"), "node", "left"
    ).selectExpr(
        "text_print", "n_shingles", "coalesce(lowest_id, first_id) AS lowest_id"
    )
    doc_groups = lookup(
        docs.select("doc_id", fingerprint("text").alias("text_print")),
        groups,
        "text_print",
    )
    component_sql = "IF(n_shingles = 0, doc_id, lowest_id)"
    return doc_groups.selectExpr(
        "doc_id",
        "text_print",
        "n_shingles",
        f"{component_sql} AS component_id",
        f"doc_id <=> {component_sql} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop near-duplicate documents, leaving all columns of the remaining rows unchanged.

    Among rows with the same id and text, keep the first when ordered by the other columns cast to strings.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    kept = (
        group_near_duplicates(docs, similarity)
        .filter("kept")
        .select(struct("doc_id", "text_print").alias(key_col))
    )
    order_cols = [
        col(f"`{name.replace('`', '``')}`").cast("string")
        for name in docs.columns
        if name != "text"
    ]
    return (
        docs.withColumn(
            key_col, struct("doc_id", fingerprint("text").alias("text_print"))
        )
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(*order_cols)),
        )
        .filter(col(rank_col) == 1)
        .join(kept, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _sketch_distinct_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    sketch = batched_udf(
        docs.sparkSession, similarity.sketch, "n_shingles long, sketch array<long>"
    )
    return (
        docs.select(
            "doc_id",
            fingerprint("text").alias("text_print"),
            sketch(valid_utf8_text().cast("binary")).alias("of"),
        )
        .groupBy("text_print")
        .agg(F.min("doc_id").alias("first_id"), any_value("of").alias("of"))
        .select(
            monotonically_increasing_id().alias("node"),
            "text_print",
            "first_id",
            "of.*",
        )
    )


def _build_candidate_groups(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each `node` with the `pivot` (minimum node) of every posting list it shares with another node.

    `lists` counts these posting lists and `weight` sums their lengths. A higher weight means that the node is more
    representative of its group.
    """
    next_values_sql = "".join(
        f", sketch[(place + {step}) % size(sketch)]"
        for step in range(1, similarity.run_length)
    )
    index_keys_sql = (
        f"transform(sketch, (value, place) -> xxhash64(value{next_values_sql}))"
    )
    postings = nodes.selectExpr("node", f"explode({index_keys_sql}) AS list")
    list_stats = postings.groupBy("list").agg(
        F.min("node").alias("pivot"), count("*").alias("length")
    )
    shared_postings = lookup(postings, list_stats.filter("length > 1"), "list")
    return shared_postings.groupBy("pivot", "node").agg(
        count("*").alias("lists"), F.sum("length").alias("weight")
    )


def _merge_overlapping_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Merge groups whose pivots share at least an eighth of their posting lists, as their members mostly overlap."""
    merge_targets = (
        members.filter(8 * col("lists") >= similarity.sketch_size)
        .groupBy("node")
        .agg(F.min("pivot"))
    )
    remapped = lookup(members, merge_targets.toDF("pivot", "home"), "pivot", "left")
    return remapped.groupBy(coalesce("home", "pivot").alias("pivot"), "node").agg(
        F.sum("weight").alias("weight")
    )


def _fetch_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(
        fingerprint("text").alias("text_print"),
        valid_utf8_text().cast("binary").alias("text"),
    )
    matched = join_keys(texts, candidates.select("text_print", "node"), "text_print")
    return matched.select("node", "text").dropDuplicates(["node"])


def _label_components(
    blocks: DataFrame, texts: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Return the `component` of every `node` that matches another node in one of its candidate groups."""

    def find_components(tiles: DataFrame) -> DataFrame:
        return materialize_as_parquet(
            connected_components(_find_links(tiles, texts, similarity))
        )

    labels = find_components(_build_intra_block_tiles(blocks))
    unresolved = _find_unresolved_members(blocks, labels)
    if unresolved.isEmpty():
        return labels
    blocks = materialize_as_parquet(
        _assign_blocks(
            _regroup_by_rarest_shingles(unresolved, texts, similarity), block_docs
        )
    )
    labels = materialize_as_parquet(
        _relabel(labels, find_components(_build_intra_block_tiles(blocks)))
    )
    unresolved = _find_unresolved_members(blocks, labels)
    if unresolved.isEmpty():
        return labels
    return materialize_as_parquet(
        _relabel(labels, find_components(_across_blocks(unresolved, block_docs)))
    )


def _blocks_needed(block_docs: int) -> Column:
    return ceil(greatest(count("*") / block_docs, F.sum("n_shingles") / BLOCK_SHINGLES))


def _assign_blocks(members: DataFrame, block_docs: int) -> DataFrame:
    group_stats = members.groupBy("pivot").agg(
        _blocks_needed(block_docs).alias("blocks"),
        F.max(struct("weight", "node"))["node"].alias("typical"),
    )
    return lookup(members, group_stats, "pivot").withColumn(
        "block", expr("pmod(xxhash64(pivot, node), blocks)")
    )


def _build_intra_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block. Each includes its group's most representative node, which usually connects them."""
    return blocks.selectExpr(
        "pivot",
        "0L AS strip",
        "explode(IF(node = typical, sequence(0L, blocks - 1), array(block))) AS block",
        "node",
        "component",
        "true AS probe",
        "true AS target",
    )


def _find_unresolved_members(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of disconnected multi-block groups. `outsider` flags nodes outside the largest component."""
    multi_block = blocks.filter("blocks > 1").drop("component")
    labelled = multi_block.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_sizes = labelled.groupBy("pivot", "component").count()
    group_stats = component_sizes.groupBy("pivot").agg(
        expr("max(struct(count, component)).component AS largest"),
        count("*").alias("components"),
    )
    unresolved = lookup(labelled, group_stats.filter("components > 1"), "pivot")
    return materialize_as_parquet(
        unresolved.withColumn("outsider", col("component") != col("largest"))
    )


def _regroup_by_rarest_shingles(
    unresolved: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Regroup candidates by positional filtering (Xiao et al., 2008), preserving all cross-component edges.

    Only shingles that occur in multiple components can produce such an edge. A pair's `overlap` is bounded by the
    number of shingles either node has from their rarest shared shingle onwards. A node is therefore indexed under a
    shingle only if that bound allows a match with the smallest node in the posting list. As a result, a common
    passage groups only the nodes that contain little else.
    """

    def join_cross_component_stats(postings: DataFrame, agg_expr: Column) -> DataFrame:
        spans_components = (F.min("component") < F.max("component")).alias("mixed")
        shingle_stats = (
            postings.groupBy("shingle")
            .agg(agg_expr, spans_components)
            .filter("mixed")
            .drop("mixed")
        )
        return lookup(postings, materialize_as_parquet(shingle_stats), "shingle")

    def overlap_filter(union_size_sql: str) -> str:
        return f"100L * overlap >= {similarity.percent} * ({union_size_sql})"

    hash_shingles = batched_udf(
        unresolved.sparkSession, similarity.shingle_hashes, "array<long>"
    )
    nodes = unresolved.select("node", "component", "n_shingles").distinct()
    hashed = texts.join(nodes, "node").withColumn("hashes", hash_shingles("text"))
    shared = join_cross_component_stats(
        hashed.select(*nodes.columns, explode("hashes").alias("shingle")),
        count("*").alias("length"),
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("length"), "shingle")
    )
    prefixes = materialize_as_parquet(
        shared.withColumn("overlap", max_overlap).filter(overlap_filter("n_shingles"))
    )
    with_min_size = join_cross_component_stats(
        prefixes, F.min("n_shingles").alias("smallest")
    )
    candidates = join_cross_component_stats(
        with_min_size.filter(overlap_filter("n_shingles + smallest - overlap")),
        F.min("node").alias("pivot"),
    )
    return candidates.groupBy("pivot", *nodes.columns).agg(count("*").alias("weight"))


def _across_blocks(members: DataFrame, block_docs: int) -> DataFrame:
    """Split each group's `outsider` nodes into strips and build a tile for every (strip, block) pair."""
    probe_nodes = members.filter("outsider")
    strip_counts = probe_nodes.groupBy("pivot").agg(
        _blocks_needed(block_docs).alias("strips")
    )
    cols = ("pivot", "node", "component")
    probes = lookup(probe_nodes, strip_counts, "pivot").selectExpr(
        *cols,
        "pmod(xxhash64(node), strips) AS strip",
        "explode(sequence(0L, blocks - 1)) AS block",
        "true AS probe",
    )
    targets = lookup(members, strip_counts, "pivot").selectExpr(
        *cols, "explode(sequence(0L, strips - 1)) AS strip", "block", "false AS probe"
    )
    return probes.unionByName(targets).withColumn("target", ~col("probe"))


def _find_links(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each tile's probes with its targets and return edges between the components to merge."""
    min_estimate = similarity.min_estimate

    def find_tile_edges(table: pa.Table) -> pa.Table:
        tile = Tile(table["text"].to_pylist(), similarity, min_estimate)
        initial_labels = table["component"].to_numpy()
        labels = initial_labels.copy()
        pending_targets = table["target"].to_numpy().copy()
        for probe in table["probe"].to_numpy().nonzero()[0].tolist():
            pending_targets[probe] = False
            matches = tile.linked(probe, pending_targets & (labels != labels[probe]))
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed = labels != initial_labels
        return pa.table({"node": initial_labels[changed], "other": labels[changed]})

    grouped_tiles = lookup(tiles, texts, "node").groupBy("pivot", "strip", "block")
    return grouped_tiles.applyInArrow(find_tile_edges, "node long, other long")


def _relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply component merges to the node labels, treating each unlabelled node as its own component."""
    remapped = lookup(labels, merges.toDF("component", "merged"), "component", "left")
    new_labels = merges.join(labels, "node", "left_anti")
    return remapped.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).unionByName(new_labels)
