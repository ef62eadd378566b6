"""Split an extract into consecutive batches and merge each into a stored table exactly once."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, percentile_approx

from starforge.operators.lookups import exclude_existing_rows
from starforge.operators.numbering import add_surrogate_key
from starforge.sinks.store import Change, TableStore
from starforge.sources.layouts import ROW_NO

# Callback that writes one batch, given the open transaction, the batch's rows and the batch number.
MergeFn = Callable[[Change, DataFrame, int], object]


@dataclass(frozen=True)
class Batch:
    """A batch of extract rows. `last` is the highest row position, or None if the batch is empty."""

    rows: DataFrame
    last: int | None


def split_in_half(df: DataFrame, position_col: str = ROW_NO) -> list[Batch]:
    """Split rows into two halves by position, rounding the first batch's size down."""
    return split_by_fractions(df, [Fraction(1, 2)], position_col)


def split_by_fractions(
    df: DataFrame, fractions: Sequence[Fraction], position_col: str = ROW_NO
) -> list[Batch]:
    """Split at exact, ascending cumulative fractions of the row count, rounded down. The last batch holds the rest."""
    row_count, max_position = df.agg(count("*"), F.max(position_col)).first()
    split_ranks = [int(row_count * fraction) for fraction in fractions]
    ranked = add_surrogate_key(df.select(position_col), "place", [position_col])
    position_by_rank = dict(ranked.filter(col("place").isin(split_ranks)).collect())
    return split_at_positions(
        df, [*map(position_by_rank.get, split_ranks), max_position], position_col
    )


def split_evenly(
    df: DataFrame, num_batches: int, position_col: str = ROW_NO
) -> list[Batch]:
    """Split rows into consecutive batches of approximately equal size."""
    fractions = [i / num_batches for i in range(num_batches)]
    bounds, max_position = df.agg(
        percentile_approx(position_col, fractions), F.max(position_col)
    ).first()
    return split_at_positions(
        df,
        [*(min(bound, max_position) for bound in (bounds or [])[1:]), max_position],
        position_col,
    )


def split_at_positions(
    df: DataFrame, upper_bounds: Sequence[int | None], position_col: str = ROW_NO
) -> list[Batch]:
    """Split rows into batches at ascending, inclusive upper bounds. A leading None produces an empty batch."""
    batches, remaining = [], df
    for upper_bound in upper_bounds:
        if upper_bound is None:
            batches.append(Batch(df.filter("false"), None))
        else:
            batches.append(
                Batch(remaining.filter(col(position_col) <= upper_bound), upper_bound)
            )
            remaining = df.filter(col(position_col) > upper_bound)
    return batches


def merge_in_order(
    store: TableStore, table: str, batches: Iterable[Batch], merge_fn: MergeFn
) -> DataFrame:
    """Merge batches supplied in `row_no` order, one commit per batch, and return the stored table.

    Each commit also records the extract's high-water mark. Rows at or below that mark are skipped,
    so replays and restarts are idempotent.
    """
    for batch in batches:
        progress = store.marks.get(table, {"deliveries": 0, "loaded_to": None})
        batch_df = batch.rows
        batch_number = progress["deliveries"] + 1
        if progress["loaded_to"] is not None:
            if batch.last is None or batch.last <= progress["loaded_to"]:
                continue
            batch_df = batch_df.filter(col(ROW_NO) > progress["loaded_to"])
        with store.change() as change:
            merge_fn(change, batch_df, batch_number)
            change.marks[table] = {"deliveries": batch_number, "loaded_to": batch.last}
    return store.read(table)


def merge_with_retries(
    store: TableStore,
    table: str,
    batches: Iterable[Batch],
    merge_fn: Callable[[Change, DataFrame, int], DataFrame],
) -> DataFrame:
    """Merge batches like `merge_in_order`, using a `merge_fn` that returns its unmatched rows.

    Unmatched rows are queued in `waiting_TABLE`. Each run retries them first, under the last batch number.
    """
    retry_table = f"waiting_{table}"
    if retry_table in store:
        with store.change() as change:
            change.replace(
                retry_table,
                merge_fn(
                    change, store.read(retry_table), store.marks[table]["deliveries"]
                ),
            )

    def merge_and_queue_unmatched(
        change: Change, batch_df: DataFrame, batch_number: int
    ) -> None:
        change.append(retry_table, merge_fn(change, batch_df, batch_number))

    return merge_in_order(store, table, batches, merge_and_queue_unmatched)


def reset_table(change: Change, table: str) -> None:
    """Drop a table, its high-water mark and its retry table before a rebuild."""
    change.marks.pop(table, None)
    for name in (table, f"waiting_{table}"):
        change.tables.pop(name, None)


def align_schema(change: Change, table: str, df: DataFrame) -> DataFrame:
    """Align `df` and the target table on the extra columns that jobs add to the star schema.

    New columns are added to the table. If the table is partitioned by `month` and `df` lacks it, it is
    looked up in `dim_date`. Any other columns missing from `df` are filled with null.
    """
    if table not in change.tables:
        return df
    metadata = change.tables[table]
    for column, dtype in df.dtypes:
        if column not in metadata.types:
            change.add_column(table, column, dtype)
    if "month" in metadata.partition_by and "month" not in df.columns:
        months = change.read("dim_date").selectExpr(
            "time_sk", "trunc(date, 'month') AS month"
        )
        df = df.join(broadcast(months), "time_sk")
    return df.select(
        "*",
        *(
            lit(None).alias(column)
            for column in metadata.types
            if column not in df.columns
        ),
    )


def filter_new_rows(
    store: TableStore, table: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that are not already in the table, matching on `key_cols`."""
    return (
        exclude_existing_rows(df, store.read(table), key_cols) if table in store else df
    )


def assign_next_keys(
    store: TableStore,
    table: str,
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    key_type: str,
) -> DataFrame:
    """Assign consecutive surrogate keys to new rows, starting after the table's maximum key."""
    max_key = (
        store.read(table).agg(F.max(key_col)).first()[0] if table in store else None
    )
    return add_surrogate_key(df, key_col, order_by, key_type, after=max_key or 0)
