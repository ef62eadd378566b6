"""Scalable forward and backward fill, ordered by a unique integer position.

Rows are partitioned into blocks by the high bits of their position. A window function fills each block,
and values are carried between blocks by recursively filling the table of each block's last value.
Positions are unique, so no window partition exceeds 2**24 rows regardless of gaps, and no sampling is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    shiftright,
    struct,
)

from starforge.session import materialize

_BLOCK_BITS = (16, 24)


def forward_fill(
    df: DataFrame, column: str, position_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace each null with the previous non-null value in its `partition_by` group."""
    with_previous = add_last_before(df, column, "_earlier", position_col, partition_by)
    return with_previous.withColumn(column, coalesce(column, "_earlier")).drop(
        "_earlier"
    )


def backward_fill(
    df: DataFrame, column: str, position_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace each null with the next non-null value in its `partition_by` group."""
    reversed_df = df.withColumn("_mirrored", bitwise_not(position_col))
    return forward_fill(reversed_df, column, "_mirrored", partition_by).drop(
        "_mirrored"
    )


def add_last_before(
    df: DataFrame,
    column: str,
    output_col: str,
    position_col: str,
    partition_by: Sequence[str] = (),
    otherwise: str | None = None,
) -> DataFrame:
    """Add `output_col` with the last non-null value of `column` strictly before each row.

    If there is none, fall back to the group's first non-null value of the `otherwise` column, when given.
    """

    def fill_level(
        level_df: DataFrame, order_col: str, result_col: str, block_bits: Sequence[int]
    ) -> DataFrame:
        preceding_window = Window.orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if not block_bits:
            previous_value = last(column, True).over(
                preceding_window.partitionBy(*partition_by)
            )
            full_window = preceding_window.partitionBy(*partition_by).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            fallback = (
                first(otherwise, True).over(full_window) if otherwise else lit(None)
            )
            return level_df.withColumn(result_col, coalesce(previous_value, fallback))

        block_col, block_id_col, carry_col = (
            f"_{role}_{len(block_bits)}" for role in ("block", "number", "inherited")
        )
        # Null struct fields compare as equal, so a struct join key also matches null groups.
        with_block = level_df.withColumn(
            block_col,
            struct(
                *partition_by, shiftright(order_col, block_bits[0]).alias(block_id_col)
            ),
        )
        agg_exprs = [
            f"max_by({column}, {order_col}) FILTER (WHERE {column} IS NOT NULL) AS {column}"
        ]
        if otherwise:
            agg_exprs.append(
                f"min_by({otherwise}, {order_col}) FILTER (WHERE {otherwise} IS NOT NULL) AS {otherwise}"
            )
        block_summaries = with_block.groupBy(
            *partition_by, col(block_col)[block_id_col].alias(block_id_col)
        ).agg(*map(expr, agg_exprs))
        if level_df is df:
            # Higher levels read the block summaries twice, so materialize them to avoid rescanning the input.
            block_summaries = materialize(block_summaries)
        carry_values = fill_level(
            block_summaries, block_id_col, carry_col, block_bits[1:]
        ).select(struct(*partition_by, block_id_col).alias(block_col), carry_col)
        locally_filled = with_block.withColumn(
            result_col, last(column, True).over(preceding_window.partitionBy(block_col))
        )
        joined = locally_filled.join(carry_values, block_col, "left")
        return joined.withColumn(result_col, coalesce(result_col, carry_col)).drop(
            block_col, carry_col
        )

    return fill_level(df, position_col, output_col, _BLOCK_BITS)
