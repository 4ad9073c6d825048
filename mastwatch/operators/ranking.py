"""Top-N selection, first or last row per key, and global row numbering."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.session import checkpoint_reliably

# monotonically_increasing_id() is the partition ID followed by this many bits of row index.
_ROW_INDEX_BITS = 33


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a leading 1-based ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(limit).select(row_number, "*")


def earliest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, partially aggregating before the shuffle."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row per key by ``order_by``, partially aggregating before the shuffle."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def _select_row_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    deduplicated = aggregate_by(
        df,
        keys,
        _row=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))",
    )
    return deduplicated.select(*keys, "_row.*")


def number_rows(df: DataFrame, output_col: str, *order_by: Column | str) -> DataFrame:
    """Add a global 1-based row number without a single-task sort. ``order_by`` must have no ties.

    The rows are sorted across partitions and checkpointed; a row's number is its position in its
    partition plus the sizes of all preceding partitions. Only those sizes are collected.
    """
    sorted_df = checkpoint_reliably(
        extend(df.orderBy(*order_by), _id="monotonically_increasing_id()")
    )
    partition_id = f"int(shiftright(_id, {_ROW_INDEX_BITS}))"
    sizes = dict(aggregate_by(sorted_df, [partition_id], size="count(*)").collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return extend(
        sorted_df, **{output_col: f"{offset_expr} + (_id & {2**_ROW_INDEX_BITS - 1}L)"}
    ).drop("_id")
