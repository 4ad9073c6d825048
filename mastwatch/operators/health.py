"""Sliding-window network health, maintained as additive totals for each minute."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import union_by_name
from mastwatch.settings import HEALTH_WINDOW

_AVERAGED_METRICS = ("latency_ms", "throughput_mbps", "packet_loss_pct")
_TOTALS = {
    "samples": "count(*)",
    "up_samples": "count_if(network_status = 'UP')",
    **{f"sum_{metric}": f"sum({metric})" for metric in _AVERAGED_METRICS},
}
_FIRST_MINUTE = f"{times.ceil_to('event_ts', times.MINUTE)} AS first_minute"


def select_input_columns(measurements: DataFrame) -> DataFrame:
    """Select the columns needed to compute the health metrics."""
    return measurements.select(
        "cell_id", "event_ts", "network_status", *_AVERAGED_METRICS
    )


def _explode_sliding_windows(df: DataFrame, window: timedelta) -> DataFrame:
    """Explode each per-minute row into one row per window containing it, keyed by ``as_of``."""
    last_minute = times.shift_timestamp("first_minute", window - times.MINUTE)
    window_ends = f"explode(sequence(first_minute, {last_minute}, INTERVAL 1 MINUTE))"
    return extend(df, as_of=window_ends).drop("first_minute")


def get_window_cells(
    measurements: DataFrame, window: timedelta = HEALTH_WINDOW
) -> DataFrame:
    """Return distinct ``(cell_id, as_of)`` pairs for the windows in which each cell reported."""
    cell_minutes = measurements.selectExpr("cell_id", _FIRST_MINUTE).distinct()
    return _explode_sliding_windows(cell_minutes, window).distinct()


def add_to_totals(
    existing_totals: DataFrame,
    measurements: DataFrame,
    new_cells: DataFrame,
    window: timedelta = HEALTH_WINDOW,
) -> DataFrame:
    """Return updated totals for the windows affected by new ``measurements``.

    ``new_cells`` holds their :func:`get_window_cells` pairs not yet counted in ``existing_totals``.
    """
    increments = _explode_sliding_windows(
        aggregate_by(measurements, [_FIRST_MINUTE], **_TOTALS), window
    )
    combined = union_by_name(
        existing_totals,
        extend(increments, touched="true"),
        new_cells.selectExpr("as_of", "1L AS active_cells"),
    )
    sum_aggs = {name: f"sum({name})" for name in (*_TOTALS, "active_cells")}
    totals = aggregate_by(combined, ["as_of"], touched="any(touched)", **sum_aggs)
    return totals.filter("touched").drop("touched")


def compute_health_metrics(totals: DataFrame) -> DataFrame:
    """Compute availability and metric averages from the window totals."""
    return totals.selectExpr(
        "as_of",
        "samples",
        "active_cells",
        "100D * up_samples / samples AS health_pct",
        *(f"sum_{metric} / samples AS avg_{metric}" for metric in _AVERAGED_METRICS),
    )
