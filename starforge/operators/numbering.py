"""Sequential keys and running totals over a global ordering, without a single-partition window.

Rows are range-partitioned, sorted and checkpointed. The checkpoint is required because range bounds are
sampled and every later pass must see the same partitions. Each partition then only needs one offset:
the total over all preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    split,
)

from starforge.session import materialize

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID above them.
ROW_OFFSET_BITS = 33
ROW_OFFSET_MASK = 2**ROW_OFFSET_BITS - 1

_MAX_KEY_BY_TYPE = {"int": 2**31 - 1, "bigint": 2**63 - 1}
_SLOT = "_slot"


def add_surrogate_key(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    key_type: str = "bigint",
    after: int = 0,
) -> DataFrame:
    """Add a gapless surrogate key starting at `after` + 1 as the first column.

    `order_by` must have no ties. If it is empty, rows are numbered in their current order, without a shuffle.
    """
    partitioned_df = _range_partition(rows, order_by)
    (offsets,) = _compute_partition_offsets(partitioned_df, [count("*")])
    if after + offsets[-1] > _MAX_KEY_BY_TYPE[key_type]:
        raise OverflowError(
            f"{name} would reach {after + offsets[-1]}, beyond {key_type}; use bigint keys"
        )
    key = _value_for_partition(offsets) + expr(
        f"({_SLOT} & {ROW_OFFSET_MASK}) + {after + 1}"
    )
    return partitioned_df.select(key.cast(key_type).alias(name), "*").drop(_SLOT)


def add_running_totals(
    rows: DataFrame, totals: Mapping[str, Column], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add an inclusive running total for each named integer expression in `totals`. `order_by` must have no ties."""
    partitioned_df = _range_partition(rows, order_by)
    sums = [F.sum(coalesce(value, lit(0))) for value in totals.values()]
    window = (
        Window.partitionBy(_partition_id())
        .orderBy(_SLOT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_partition_offsets(partitioned_df, sums)
    return partitioned_df.withColumns(
        {
            name: _value_for_partition(offset) + total.over(window)
            for name, total, offset in zip(totals, sums, offsets)
        }
    ).drop(_SLOT)


def count_before(
    rows: DataFrame, column: str, name: str, descending: bool = False
) -> DataFrame:
    """Count the rows that sort strictly before each distinct value of `column`.

    This equals rank minus one. Only distinct values are sorted, so frequent values do not skew the sort.
    """
    counts = rows.groupBy(column).agg(count("*").alias("_rows"))
    sort_order = desc(column) if descending else asc(column)
    cumulative_counts = add_running_totals(counts, {name: col("_rows")}, [sort_order])
    return cumulative_counts.withColumn(name, col(name) - col("_rows")).drop("_rows")


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = rows.orderBy(*order_by) if order_by else rows
    return materialize(sorted_df.withColumn(_SLOT, monotonically_increasing_id()))


def _partition_id() -> Column:
    return expr(f"int(shiftright({_SLOT}, {ROW_OFFSET_BITS}))")


def _compute_partition_offsets(
    partitioned_df: DataFrame, measures: Sequence[Column]
) -> list[list[int]]:
    """Return, for each measure, the starting offset of every partition followed by the grand total."""
    totals_by_id = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy(_partition_id()).agg(*measures).collect()
    }
    totals = [
        totals_by_id.get(index, [0] * len(measures))
        for index in range(max(totals_by_id, default=0) + 1)
    ]
    return [list(accumulate(values, initial=0)) for values in zip(*totals)]


def _value_for_partition(values: Sequence[int]) -> Column:
    # A single string literal, constant-folded into an array, keeps planning cheap for any number of partitions.
    return get(
        split(lit(",".join(map(str, values))), ",").cast("array<bigint>"),
        _partition_id(),
    )
