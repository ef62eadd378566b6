"""Deduplicate blocks of lines across documents, keeping them only in the earliest document.

A document that shares a rare line is paired with the first document that contains it. The pair's line hashes
are aligned by patience diff, and aligned blocks that meet a minimum length are removed from the later document.
A short line, such as a closing brace, is therefore removed only as part of a duplicated passage.

Cost is proportional to the number of shared lines. Each line yields one pair per document instead of all pairs, and
only the page (fixed-size chunk of lines) containing it is fetched from the earlier document. Frequent lines are
boilerplate and would pair many documents with the same page, so they, and runs of them, are treated as duplicates
of their first occurrence without a diff.

Lines are split on line feeds, trimmed and compared by a 64-bit hash. Blank lines are ignored when forming blocks.
Documents are ordered by `doc_id`, nulls last, then by fingerprint. Rows with the same id and text are treated as one
document and get the same result. Null text, empty text and empty tables pass through unchanged.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

from starforge.llm.corpus import fingerprint, unique_column_name, valid_utf8_text
from starforge.llm.expressions import let
from starforge.llm.patience import Match, patience_diff
from starforge.llm.tasks import batched_udf
from starforge.operators.lookups import lookup
from starforge.session import materialize_as_parquet

# Each page also includes the first line of the next, so every pair of adjacent lines appears on some page.
PAGE_LINES = 64

_WHITE_SPACE = " \t\r\v\f"


def remove_repeated_blocks(
    docs: DataFrame,
    min_block_chars: int = 20,
    rare_limit: int = 100,
    column: str = "n_lines_removed",
) -> DataFrame:
    """Remove duplicate blocks from each row's `text` and store the number of removed lines in `column`.

    A line is rare if it appears on at most `rare_limit` pages. An existing `column` is replaced; all others are kept.
    """
    line_hashes_df = materialize_as_parquet(_hash_lines(docs))
    pages_df = _split_into_pages(line_hashes_df)
    duplicate_lines_df = materialize_as_parquet(
        _find_duplicate_lines(pages_df, rare_limit)
    )
    candidates_df = _find_alignment_candidates(duplicate_lines_df, pages_df)

    key_col = unique_column_name(docs, f"{column}_key")
    mask_col = unique_column_name(docs, f"{column}_mask")
    mark_blocks_udf = batched_udf(
        docs.sparkSession,
        partial(mark_blocks, min_chars=min_block_chars),
        "array<boolean>",
    )
    removal_masks_df = (
        line_hashes_df.dropDuplicates(["key"])
        .join(candidates_df, "key")
        .select(
            col("key").alias(key_col),
            mark_blocks_udf("hashes", "sizes", "pages", "frequent").alias(mask_col),
        )
        .filter(array_contains(mask_col, True))
    )
    joined_df = lookup(
        docs.withColumn(key_col, fingerprint("doc_id", "text")),
        materialize_as_parquet(removal_masks_df),
        key_col,
        "left",
    )
    deduplicated_text = f"array_join(filter(split(text, '\n'), (line, place) -> NOT {mask_col}[place]), '\n')"
    return joined_df.withColumns(
        {
            "text": expr(f"IF({mask_col} IS NULL, text, {deduplicated_text})"),
            column: expr(
                f"bigint(coalesce(array_size(array_remove({mask_col}, false)), 0))"
            ),
        }
    ).drop(key_col, mask_col)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute the hash and length of every trimmed line in each document."""
    lines = transform(
        split(valid_utf8_text(), "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("rank"),
        fingerprint("doc_id", "text").alias("key"),
        lines.alias("lines"),
    ).selectExpr(
        "rank",
        "key",
        "transform(lines, line -> xxhash64(line)) AS hashes",
        "transform(lines, line -> length(line)) AS sizes",
    )


def _split_into_pages(line_hashes_df: DataFrame) -> DataFrame:
    """Split each document's non-blank lines into pages, each identified by a content hash."""
    pages = let(
        {"filled": "filter(hashes, (line, place) -> sizes[place] > 0)"},
        f"transform(sequence(1, greatest(size(filled), 1), {PAGE_LINES}), top -> slice(filled, top, {PAGE_LINES + 1}))",
    )
    return line_hashes_df.selectExpr(
        "rank", "key", f"explode({pages}) AS lines"
    ).withColumn("page", xxhash64("lines"))


def _find_duplicate_lines(pages: DataFrame, rare_limit: int) -> DataFrame:
    """Find each `line` that also occurs in an earlier document, with the `page` of its first occurrence if rare."""
    page_lines = array_distinct(F.slice("lines", 1, PAGE_LINES))
    postings_df = pages.select("rank", "key", "page", explode(page_lines).alias("line"))
    first_occurrences_df = (
        postings_df.groupBy("line")
        .agg(
            count("*").alias("holders"),
            F.min(struct("rank", "key", "page")).alias("origin"),
        )
        .filter("holders > 1")
    )
    return (
        lookup(postings_df.select("line", "key"), first_occurrences_df, "line")
        .filter("key != origin.key")
        .selectExpr(
            "key", "line", f"IF(holders <= {rare_limit}, origin.page, NULL) AS page"
        )
    )


def _find_alignment_candidates(
    duplicate_lines_df: DataFrame, pages: DataFrame
) -> DataFrame:
    """For each document with duplicate lines, collect the earlier `pages` to diff against and its `frequent` lines."""
    pairs_df = (
        duplicate_lines_df.filter("page IS NOT NULL").select("key", "page").distinct()
    )
    candidate_pages_df = pairs_df.join(
        pages.select("page", "lines").dropDuplicates(["page"]), "page"
    ).select("key", "lines")
    frequent_lines_df = duplicate_lines_df.filter("page IS NULL").select("key", "line")
    return (
        candidate_pages_df.unionByName(frequent_lines_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            collect_list("lines").alias("pages"), collect_list("line").alias("frequent")
        )
    )


def mark_blocks(
    hashes: list[int],
    sizes: list[int],
    pages: list[list[int]],
    frequent: list[int],
    min_chars: int,
) -> list[bool]:
    """Return a mask of the document's lines that are in duplicate blocks. Every occurrence of a block is marked."""
    line_numbers = [line_number for line_number, size in enumerate(sizes) if size]
    lines = [hashes[line_number] for line_number in line_numbers]
    first_positions = {line: pos for pos, line in reversed(list(enumerate(lines)))}
    duplicate_lines = set(frequent)
    adjacent_pairs = {
        pair for pair in pairwise(lines) if duplicate_lines.issuperset(pair)
    }
    for page in pages:
        matches = set(_align(lines, first_positions, page))
        duplicate_lines.update(page[page_pos] for _, page_pos in matches)
        adjacent_pairs.update(
            (page[j - 1], page[j]) for i, j in matches if (i - 1, j - 1) in matches
        )

    removal_mask, start = [False] * len(hashes), 0
    for stop in range(1, len(lines) + 1):
        if tuple(lines[stop - 1 : stop + 1]) not in adjacent_pairs:
            block = slice(line_numbers[start], line_numbers[stop - 1] + 1)
            if lines[start] in duplicate_lines and sum(sizes[block]) >= min_chars:
                removal_mask[block] = [True] * (block.stop - block.start)
            start = stop
    return removal_mask


def _align(
    lines: list[int], first_positions: dict[int, int], page: list[int]
) -> Iterator[Match]:
    """Diff a page against the document ranges it overlaps, repeating on unmatched lines to detect moved blocks."""
    offsets = {
        first_positions[line] - pos
        for pos, line in enumerate(page)
        if line in first_positions
    }
    candidate_positions = {
        pos
        for offset in offsets
        for pos in range(max(offset, 0), min(offset + len(page), len(lines)))
    }
    doc_positions = sorted(candidate_positions)
    page_positions = list(range(len(page)))
    while matches := patience_diff(
        [lines[pos] for pos in doc_positions], [page[pos] for pos in page_positions]
    ):
        for i, j in reversed(matches):
            yield doc_positions.pop(i), page_positions.pop(j)
