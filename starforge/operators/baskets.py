"""Exact co-occurrence counts for item pairs that share at least two baskets.

Every such pair shares a basket that is not the largest basket of either item. Each item is therefore
removed from its largest basket before pairs are generated, which avoids a quadratic blow-up on an
oversized basket. This misses at most one shared basket per pair, which a single lookup recovers.
The remaining items are split into chunks so that no task has to hold an entire large basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr

from starforge.operators.lookups import lookup
from starforge.session import materialize

CHUNK_ITEMS = 256


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return pairs `a` < `b` with their shared and per-item basket counts, given distinct (`basket`, `item`) rows."""
    with_size = materialize(
        lookup(
            basket_items,
            basket_items.groupBy("basket").agg(count("*").alias("size")),
            "basket",
        )
    )
    item_stats = with_size.groupBy("item").agg(
        count("*").alias("baskets"), expr("max(struct(size, basket)) AS largest")
    )
    frequent_items = materialize(item_stats.filter("baskets > 1"))
    remaining = lookup(with_size.filter("size > 1"), frequent_items, "item").filter(
        "basket != largest.basket"
    )

    pairs = (
        _generate_basket_pairs(remaining)
        .groupBy("a", "b")
        .agg(count("*").alias("found"))
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, frequent_items.toDF(side, f"baskets_{side}", f"largest_{side}"), side
        )
    # Only the smaller of the two largest baskets can contain both items.
    probes = pairs.selectExpr(
        "*",
        "least(largest_a, largest_b).basket AS basket",
        "IF(largest_a < largest_b, b, a) AS item",
    )
    probe_results = lookup(
        probes,
        with_size.selectExpr("basket", "item", "1 AS missed"),
        ["basket", "item"],
        "left",
    )
    totals = probe_results.selectExpr(
        "a", "b", "found + coalesce(missed, 0) AS together", "baskets_a", "baskets_b"
    )
    return totals.filter("together > 1")


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    with_chunk = basket_items.selectExpr(
        "basket",
        "item",
        f"ceil(size / {CHUNK_ITEMS}) AS chunks",
        "pmod(xxhash64(item), chunks) AS chunk",
    )
    chunks = materialize(
        with_chunk.groupBy("basket", "chunk", "chunks").agg(
            collect_list("item").alias("items")
        )
    )
    intra_chunk_pairs = (
        chunks.selectExpr("items", "explode(items) AS a")
        .selectExpr("a", "explode(items) AS b")
        .filter("a < b")
    )

    lower_chunks = chunks.filter("chunk < chunks - 1").selectExpr(
        "basket",
        "chunk AS low",
        "explode(sequence(chunk + 1, chunks - 1)) AS high",
        "items",
    )
    upper_chunks = chunks.filter("chunk > 0").selectExpr(
        "basket",
        "chunk AS high",
        "explode(sequence(0, chunk - 1)) AS low",
        "items AS partners",
    )
    # A sort-merge join shuffles chunk pairs across tasks; a broadcast join would not redistribute a basket's work.
    chunk_pairs = lower_chunks.join(
        upper_chunks.hint("merge"), ["basket", "low", "high"]
    )
    cross_chunk_pairs = chunk_pairs.selectExpr(
        "partners", "explode(items) AS item"
    ).selectExpr("item", "explode(partners) AS partner")
    return intra_chunk_pairs.union(
        cross_chunk_pairs.selectExpr("least(item, partner)", "greatest(item, partner)")
    )
