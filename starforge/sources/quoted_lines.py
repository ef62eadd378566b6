"""Parse CSV files with multiline quoted fields into records, using multiple tasks per file.

A line with an odd number of quotes opens or closes a multiline field. Each task counts these lines in its own
splits, and then only needs one offset per split: the count in all preceding splits. Only lines that belong to
multiline records are shuffled.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from starforge.functions.text import unquote
from starforge.session import materialize
from starforge.sources.layouts import ROW_NO


def parse_records(
    lines: DataFrame, field_names: list[str], separator: str
) -> DataFrame | None:
    """Parse each non-header record into the `row_no` of its first line and the string columns `field_names`.

    `lines` must come directly from a scan, with the `row_no`, `file`, `split` and `text` of every LF-terminated line.
    Returns None if a quote or carriage return violates RFC 4180, since quote counting is then unreliable.
    """
    annotated_lines = _assign_record_spans(lines)
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"\r{escaped_sep}]*+)'
    balanced_text = expr(
        """concat(IF(starts_inside, '"', ''), text, IF(ends_inside, '"', ''))"""
    )
    is_well_formed = balanced_text.rlike(
        rf"\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"
    ) & expr("NOT (ends_inside AND is_last)")
    if not annotated_lines.agg(bool_and(is_well_formed)).first()[0]:
        return None

    single_line = annotated_lines.filter(
        "NOT (starts_inside OR ends_inside) AND text != ''"
    ).select(ROW_NO, "is_header", "text")
    multiline = (
        annotated_lines.filter("starts_inside OR ends_inside")
        .groupBy("file", "span")
        .agg(
            F.min(ROW_NO).alias(ROW_NO),
            bool_or("is_header").alias("is_header"),
            array_join(
                sort_array(collect_list(struct(ROW_NO, "text")))["text"], "\n"
            ).alias("text"),
        )
    )
    records = single_line.unionByName(multiline.select(single_line.columns)).filter(
        "NOT is_header"
    )
    raw_fields = regexp_extract_all(
        concat("text", lit(separator)), lit(f"({field_pattern}){escaped_sep}"), 1
    )
    malformed_error = raise_error(
        concat(lit(f"MALFORMED CSV record, not of {len(field_names)} fields: "), "text")
    )
    parsed = records.withColumn("found", raw_fields)
    parsed = parsed.select(
        ROW_NO,
        when(size("found") == len(field_names), col("found"))
        .otherwise(malformed_error)
        .alias("found"),
    )
    return parsed.select(
        ROW_NO,
        *(unquote(col("found")[i]).alias(name) for i, name in enumerate(field_names)),
    )


def _assign_record_spans(lines: DataFrame) -> DataFrame:
    """Flag whether each line starts or ends inside quotes. Lines of the same record share a `span`."""
    lines_with_counts = materialize(_count_odd_quote_lines(lines))
    split_stats = lines_with_counts.groupBy("file", "split").agg(
        expr("sum(odd) AS odd_lines"),
        expr(f"min({ROW_NO}) FILTER (WHERE text NOT IN ('', '\\r')) AS first_filled"),
        expr(f"min({ROW_NO}) FILTER (WHERE endswith(text, '\\r')) AS first_crlf"),
        expr(f"min({ROW_NO}) AS first_line"),
        expr(f"max({ROW_NO}) AS last_line"),
    )
    file_window = Window.partitionBy("file")
    split_offsets = split_stats.select(
        "split",
        (
            F.sum("odd_lines").over(file_window.orderBy("split")) - col("odd_lines")
        ).alias("in_earlier_splits"),
        F.min("first_filled").over(file_window).alias("header"),
        F.min("first_crlf")
        .over(file_window)
        .eqNullSafe(F.min("first_line").over(file_window))
        .alias("crlf"),
        F.max("last_line").over(file_window).alias("last_line"),
    )
    return lines_with_counts.join(
        broadcast(materialize(split_offsets)), "split"
    ).selectExpr(
        ROW_NO,
        "file",
        "IF(crlf AND endswith(text, '\\r'), left(text, length(text) - 1), text) AS text",
        "(in_earlier_splits + odd_before) % 2 = 1 AS starts_inside",
        "(in_earlier_splits + odd_before + odd) % 2 = 1 AS ends_inside",
        "(in_earlier_splits + odd_before) DIV 2 AS span",
        f"{ROW_NO} = header AS is_header",
        f"{ROW_NO} = last_line AS is_last",
    )


def _count_odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Add `odd` (1 if the line has an odd quote count) and `odd_before` (its sum over earlier lines in the split)."""

    # A window would shuffle every line. A nested function is pickled by value, so executors don't need the package.
    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_totals: dict[int, int] = {}
        for batch in batches:
            splits = batch["split"].to_numpy()
            odd = batch["odd"].to_numpy()
            odd_before = np.zeros(len(batch), np.int64)
            for split in np.unique(splits):
                mask = splits == split
                running_total = split_totals.get(split, 0) + np.cumsum(
                    odd[mask], dtype=np.int64
                )
                odd_before[mask], split_totals[split] = (
                    running_total - odd[mask],
                    running_total[-1],
                )
            yield batch.append_column("odd_before", pa.array(odd_before))

    flagged = lines.withColumn(
        "odd", expr("""(octet_length(text) - octet_length(replace(text, '"'))) % 2""")
    )
    return flagged.mapInArrow(
        add_running_count, flagged.withColumn("odd_before", expr("0L")).schema
    )
