"""Time range and value list filters. All predicates are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.settings import DashboardView


def filter_trailing_window(
    df: DataFrame, ts_col: str, as_of: datetime, window: timedelta
) -> DataFrame:
    """Keep rows strictly after ``as_of - window``. There is no upper bound, to allow clock skew."""
    return df.filter(f"{ts_col} > {times.timestamp_literal(as_of - window)}")


def between(df: DataFrame, ts_col: str, start: datetime, end: datetime) -> DataFrame:
    return df.filter(
        f"{ts_col} >= {times.timestamp_literal(start)} AND {ts_col} <= {times.timestamp_literal(end)}"
    )


def filter_by_values(
    df: DataFrame, /, **allowed_values: Sequence[str] | None
) -> DataFrame:
    """Filter each column by its allowed values. ``None`` keeps all rows, an empty list none."""
    for column, values in allowed_values.items():
        if values is not None:
            df = df.filter(df[column].isin(list(values)))
    return df


def filter_by_view(
    df: DataFrame, view: DashboardView, ts_col: str = "event_ts"
) -> DataFrame:
    """Apply a dashboard view's filters, using each row's own values rather than the topology's."""
    return filter_by_values(
        between(df, ts_col, view.start, view.end),
        region=view.regions,
        technology=view.technologies,
        site_id=view.site_ids,
        cell_id=view.cell_ids,
    )
