"""Null token handling, CSV parsing and accent folding."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

# Strings treated as null in a CSV extract, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")
BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+"|")*+),'


def null_if_token(text: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def inferred_type(text: Column) -> Column:
    """Aggregate to a type name: 'bigint' or 'double' if all values match, else 'string'. No values gives 'double'."""
    all_integer, all_numeric = (
        bool_and(text.rlike(rf"\A-?{pattern}\z"))
        for pattern in (r"\d{1,18}", r"\d+(\.\d+)?")
    )
    return when(all_integer, "bigint").when(~all_numeric, "string").otherwise("double")


def split_csv_records(content: Column) -> Column:
    """Split CSV content into records, header first, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(
        regexp_replace(content, rf"\A{BYTE_ORDER_MARK}", ""), lit(_RECORD_PATTERN), 0
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields without unquoting them."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def normalize_text(text: Column | str) -> Column:
    """Strip accents, lowercase and trim text for comparison."""

    # Spark has no Unicode normalisation. A nested UDF is pickled by value, so executors don't need this package.
    @arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return trim(lower(regexp_replace(normalize_nfd(text), r"\p{M}", "")))
