"""Per-cell window functions that split a skewed cell's time series across multiple tasks.

Each cell's rows are split into short time buckets, and each bucket is aggregated to one row. A
window over these aggregates computes the state carried over from earlier buckets, which is then
prepended to each bucket as a seed row. The window over the full data can therefore be partitioned
by cell and bucket. Bucketing is skipped when the cells are known to be small.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators.cell_sizes import has_small_cells
from mastwatch.operators.frames import estimate_size_bytes, extend, aggregate_by
from mastwatch.operators.joins import find_skewed_keys, flag_known_keys, union_by_name

# A bucket with more than MAX_SLOT_ROWS rows is split using the next smaller width.
TIME_BUCKET_WIDTHS = (
    timedelta(minutes=5),
    timedelta(milliseconds=300),
    timedelta(microseconds=300),
)
MAX_SLOT_ROWS = 5_000_000


def with_time_buckets(df: DataFrame, at: str) -> DataFrame:
    """Add ``_at`` (the ``at`` expression, in epoch microseconds) and ``_slot`` (its bucket start)."""
    keys = ["cell_id", "_slot"]
    coarsest, *finer = (
        f"_at - pmod(_at, {times.duration_to_micros(width)}L)"
        for width in TIME_BUCKET_WIDTHS
    )
    bucketed = extend(extend(df, _at=at), _slot=coarsest)
    for bucket_start in finer if estimate_size_bytes(df) > MAX_SLOT_ROWS else ():
        skewed_keys = find_skewed_keys(bucketed, keys, MAX_SLOT_ROWS)
        if skewed_keys is None:
            break
        flagged = flag_known_keys(
            bucketed, skewed_keys, keys, "_crowded", spread_by="_at"
        )
        bucketed = extend(flagged, _slot=f"IF(_crowded, {bucket_start}, _slot)").select(
            *bucketed.columns
        )
    return bucketed


def with_previous(df: DataFrame, **columns: str) -> DataFrame:
    """Add lag columns per cell, ordered by ``event_ts`` and given as ``alias=source_column``."""
    if has_small_cells(df):
        cell_window = "PARTITION BY cell_id ORDER BY event_ts"
        lag_exprs = {
            alias: f"lag({name}) OVER ({cell_window})"
            for alias, name in columns.items()
        }
        return extend(df.filter("event_ts IS NOT NULL"), **lag_exprs)
    bucketed = with_time_buckets(df, "unix_micros(event_ts)").drop("_at")
    last_values = {name: f"max_by({name}, event_ts)" for name in columns.values()}
    seed_rows = extend(
        aggregate_by(bucketed, ["cell_id", "_slot"], **last_values),
        **{
            name: f"lag({name}) OVER (PARTITION BY cell_id ORDER BY _slot)"
            for name in last_values
        },
    )
    bucket_window = "PARTITION BY cell_id, _slot ORDER BY event_ts NULLS FIRST"
    lag_exprs = {
        alias: f"lag({name}) OVER ({bucket_window})" for alias, name in columns.items()
    }
    lagged = extend(union_by_name(bucketed, seed_rows), **lag_exprs)
    return lagged.filter("event_ts IS NOT NULL").drop("_slot")


def with_running_aggregates(
    df: DataFrame, at: str, agg_funcs: Mapping[str, str]
) -> DataFrame:
    """Replace columns with their running aggregate per cell, up to and including ``at``.

    Args:
        at: SQL ordering expression in epoch microseconds. Negate it for reverse time order.
        agg_funcs: Maps each column to ``sum``, ``min`` or ``max``. Nulls are ignored.
    """
    agg_exprs = {name: f"{func}({name})" for name, func in agg_funcs.items()}
    if has_small_cells(df):
        cell_window = "PARTITION BY cell_id ORDER BY _at"
        return extend(
            extend(df, _at=at).filter("_at IS NOT NULL"),
            **{
                name: f"{expr} OVER ({cell_window})" for name, expr in agg_exprs.items()
            },
        ).drop("_at")
    bucketed = with_time_buckets(df, at)
    preceding_window = "PARTITION BY cell_id ORDER BY _slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seed_rows = extend(
        aggregate_by(bucketed, ["cell_id", "_slot"], **agg_exprs),
        **{
            name: f"{expr} OVER ({preceding_window})"
            for name, expr in agg_exprs.items()
        },
    )
    bucket_window = "PARTITION BY cell_id, _slot ORDER BY _at NULLS FIRST"
    cumulative = extend(
        union_by_name(bucketed, seed_rows),
        **{name: f"{expr} OVER ({bucket_window})" for name, expr in agg_exprs.items()},
    )
    return cumulative.filter("_at IS NOT NULL").drop("_at", "_slot")
