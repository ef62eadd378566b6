"""Read extracts from landed CSV and JSON files, preserving file and record order.

An initial splittable text scan finds each file's header and detects multiline quoted fields. Files are read
in parallel splits either way. Only files with stray quotes must be parsed sequentially from the start, so
their rows are rebalanced across tasks before casting. In a file with CRLF line endings, a quoted CRLF is
read as LF.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    input_file_name,
    lit,
    raise_error,
    when,
)

from starforge.functions.calendar import parse_timestamp
from starforge.functions.text import inferred_type, null_if_token
from starforge.operators.columns import union_by_name
from starforge.operators.numbering import ROW_OFFSET_BITS, ROW_OFFSET_MASK
from starforge.session import materialize
from starforge.sources.layouts import ROW_NO, ExtractError, Layout
from starforge.sources.quoted_lines import parse_records

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which the parser then drops from some values.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    # Parse unused fields too, so that records with the wrong field count are detected.
    "columnPruning": False,
}
# Splits are numbered by their byte offset across all files, scaled to leave bits for the row offset within a task.
_SPLIT_STEPS = 2 ** (62 - ROW_OFFSET_BITS)


def read_csv_extract(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a CSV file or folder using its declared schema. Only columns used downstream are cast.

    `row_no` increases by file name, then record position. Columns are resolved against each file's own header,
    and only those present in every file are returned. The job fails on a record with the wrong field count or
    a value that cannot be cast to its declared type.
    """
    groups = [
        (layout.bind(header), fields_df)
        for header, fields_df in _read_fields(spark, path, layout.separator)
    ]
    names = [
        name
        for name in layout.types
        if all(name in positions for positions, _ in groups)
    ]
    df = union_by_name(
        fields_df.select(
            ROW_NO,
            *(_cast_field(col(f"_{positions[name]}"), layout, name) for name in names),
        )
        for positions, fields_df in groups
    )
    return df if layout.ordered else df.drop(ROW_NO)


def read_csv_inferred(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read CSV using its header names, inferring each column as bigint, double or string from all of its values.

    The first column, `_row_no`, increases by file name, then record position.
    """
    groups = list(_read_fields(spark, path, separator))
    if any(
        "" in header or len(set(map(str.lower, header))) < len(header)
        for header, _ in groups
    ):
        raise ExtractError(f"{path} has a header with an empty or repeated name")
    names = list(dict.fromkeys(name for header, _ in groups for name in header))
    aligned_df = union_by_name(
        df.toDF(ROW_NO, *(f"_{names.index(name)}" for name in header))
        for header, df in groups
    )
    raw_df = materialize(aligned_df)
    values = [null_if_token(col(f"_{index}")) for index in range(len(names))]
    dtypes = raw_df.agg(*map(inferred_type, values)).first()
    casts = (
        value.cast(dtype).alias(name)
        for value, dtype, name in zip(values, dtypes, names)
    )
    return raw_df.select(col(ROW_NO).alias(f"_{ROW_NO}"), *casts)


def read_rate_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder with one exchange-rate response per file. `request_no` is assigned in file path order."""
    responses_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    paths = sorted(responses_df.inputFiles())
    numbered_df = _add_file_numbers(
        responses_df.withColumn("_file", input_file_name()),
        paths,
        range(1, len(paths) + 1),
    )
    return numbered_df.selectExpr("_file_no AS request_no", "value AS body")


def _read_fields(
    spark: SparkSession, path: str, separator: str
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield the header and records of each group of files with the same header and multiline flag.

    Records have `row_no` and the string columns `_0`, `_1` and so on.
    """
    files = _inspect_files(spark, path)
    if not files:
        raise ExtractError(f"{path} holds no header")
    step_bytes = sum(file.size for file in files) // _SPLIT_STEPS + 1
    split_offsets = list(
        accumulate((file.size // step_bytes + 1 for file in files[:-1]), initial=0)
    )
    groups = defaultdict(list)
    for file in files:
        groups[file.header, file.spans_lines].append(
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(file.path))
        )

    def select_with_row_no(df: DataFrame, *columns: str) -> DataFrame:
        offsets_df = df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            f"_metadata.file_block_start DIV {step_bytes} AS _split",
            # A task reads its splits sequentially, so its row counter increases within each split.
            f"monotonically_increasing_id() & {ROW_OFFSET_MASK} AS _record",
        )
        numbered_df = _add_file_numbers(
            offsets_df, [file.path for file in files], split_offsets
        )
        return numbered_df.selectExpr(
            f"shiftleft(_file_no + _split, {ROW_OFFSET_BITS}) + _record AS {ROW_NO}",
            *columns,
        )

    for (header, is_multiline), paths in groups.items():
        names = next(csv.reader([header], delimiter=separator))
        fields = [f"_{index}" for index in range(len(names))]
        if is_multiline:
            text_df = spark.read.text(paths, lineSep="\n")
            lines_df = select_with_row_no(
                text_df,
                "_file_no AS file",
                "_file_no + _split AS split",
                "value AS text",
            )
            if (records_df := parse_records(lines_df, fields, separator)) is not None:
                yield names, records_df
                continue
        reader = spark.read.schema(", ".join(f"{field} string" for field in fields))
        records_df = select_with_row_no(
            reader.options(**_CSV_OPTIONS, sep=separator, multiLine=is_multiline).csv(
                paths
            ),
            *fields,
        )
        yield names, (
            records_df.hint("rebalance", ROW_NO) if is_multiline else records_df
        )


def _inspect_files(spark: SparkSession, path: str) -> list[Row]:
    """Return `path`, `size`, `header` and `spans_lines` for each file with a non-empty line, sorted by path."""
    lines_df = spark.read.text(path).filter("value != ''")
    files_df = lines_df.groupBy(
        expr("_metadata.file_path AS path"), expr("_metadata.file_size AS size")
    ).agg(
        expr("first(value) FILTER (WHERE _metadata.file_block_start = 0) AS header"),
        # Using collect_set also avoids the sort-based aggregation that the string-typed header would force.
        expr(
            """collect_set((octet_length(value) - octet_length(replace(value, '"'))) % 2) AS quote_parities"""
        ),
    )
    return sorted(
        files_df.selectExpr(
            "path", "size", "header", "array_max(quote_parities) = 1 AS spans_lines"
        ).collect()
    )


def _add_file_numbers(
    df: DataFrame, paths: Sequence[str], numbers: Sequence[int]
) -> DataFrame:
    """Add `_file_no` by looking up each row's `_file`.

    The listing is broadcast because Spark already holds one of the same size to plan the scan, and shuffling
    by file would send all rows of a file to a single task.
    """
    listing = pa.table(
        {
            "_file": pa.array(paths, pa.string()),
            "_file_no": pa.array(numbers, pa.int64()),
        }
    )
    unlisted_file_error = raise_error(
        concat(lit("rows were read from an unlisted file: "), "_file")
    )
    numbered_df = df.join(
        broadcast(df.sparkSession.createDataFrame(listing)), "_file", "left"
    )
    return numbered_df.withColumn("_file_no", coalesce("_file_no", unlisted_file_error))


def _cast_field(field: Column, layout: Layout, name: str) -> Column:
    text = null_if_token(field)
    dtype = layout.types[name]
    if dtype == "string":
        return text.alias(name)
    value = (
        parse_timestamp(text, fractions=True)
        if dtype == "timestamp_ntz"
        else text.try_cast(dtype)
    )
    if dtype == "double":
        value = when(F.abs(value) < float("inf"), value)
    cast_error = raise_error(
        concat(lit(f"{layout.name}.{name} is not a valid {dtype}: "), text)
    )
    return when(text.isNotNull(), coalesce(value, cast_error)).alias(name)
