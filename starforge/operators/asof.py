"""As-of join: match each row to the version of its key that was valid at the row's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from starforge.operators.columns import union_by_name
from starforge.operators.filling import forward_fill
from starforge.operators.numbering import add_surrogate_key


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    position_col: str,
) -> DataFrame:
    """Add the columns of the key's latest version with `valid_from_col` <= `time_col`, or nulls if there is none.

    A null `valid_from_col` means no lower bound, and `position_col` uniquely identifies each row. Rows and versions
    are unioned, sorted and forward-filled, which avoids a join explosion on keys with many of both.
    """
    version_cols = [column for column in versions.columns if column != key]
    version_starts = versions.select(
        key,
        col(valid_from_col).alias(time_col),
        struct(key, *version_cols).alias("_version"),
    )
    # Versions have a null position, so they sort before rows with the same timestamp.
    timeline = add_surrogate_key(
        union_by_name([df, version_starts]), "_place", [key, time_col, position_col]
    )
    filled = forward_fill(timeline, "_version", "_place").filter(
        isnotnull(position_col)
    )
    version = when(
        (col("_version")[key] == col(key)) & isnotnull(time_col), col("_version")
    )
    return filled.select(
        *df.columns, *(version[column].alias(column) for column in version_cols)
    )
