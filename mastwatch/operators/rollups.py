"""Hourly rollups per cell and daily rollups per site."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators.frames import extend, repartition_if_small, aggregate_by
from mastwatch.operators.joins import (
    find_skewed_keys,
    fits_broadcast,
    join_dimension,
    flag_known_keys,
    union_by_name,
)
from mastwatch.operators.quantiles import bracketed_percentile, percentile_of_sorted
from mastwatch.schemas import DAILY_KEY, HOURLY, HOURLY_KEY
from mastwatch.settings import REPORT_PERIOD

# Above this row count, a cell-hour's latencies are never collected into a single array.
MAX_COLLECTED_ROWS = 50_000

_P95 = 0.95
_MEAN_COLUMNS = ("latency_ms", "throughput_mbps", "packet_loss_pct")
_HOURLY_AGGREGATES = {
    **{name: f"min({name})" for name in ("site_id", "region", "technology")},
    **{f"avg_{name}": f"avg({name})" for name in (*_MEAN_COLUMNS, "cpu_usage_pct")},
    "max_active_users": "max(active_users)",
    "sample_count": "count(*)",
}
_DAILY_AGGREGATES = {
    **{
        name: f"sum({name})"
        for name in (*_MEAN_COLUMNS, "reports", "down_reports", "flags")
    },
    "active_users": "max(active_users)",
}


def with_hour(df: DataFrame) -> DataFrame:
    return extend(df, hour_ts=times.floor_to("event_ts", times.HOUR))


def with_day(df: DataFrame) -> DataFrame:
    return extend(df, day_ts=times.utc_date("event_ts"))


def hourly_cells(
    measurements: DataFrame,
    scores: DataFrame,
    only: DataFrame | None = None,
    max_gathered_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Aggregate measurements by cell and UTC hour: means, exact p95 latency, peak users and counts.

    ``only`` restricts the result to the given cell-hours. The measurements are counted first to
    detect skewed keys: cell-hours with too many latency values to sort in one task.
    """
    df = with_hour(measurements)
    # A small key set filters rows as they are read. A large one is cheaper to apply to the result.
    if only is not None and fits_broadcast(only):
        df = join_dimension(df, only, HOURLY_KEY, "left_semi")
        only = None
    skewed_keys = find_skewed_keys(df, HOURLY_KEY, max_gathered_rows)
    if skewed_keys is None:
        hourly = _aggregate_hourly(
            repartition_if_small(df, *HOURLY_KEY), gathered="true"
        )
    else:
        hourly = _aggregate_hourly_with_skew(df, skewed_keys)
    if only is not None:
        hourly = hourly.join(only, HOURLY_KEY, "left_semi")
    anomaly_counts = hourly_anomaly_counts(scores)
    return (
        hourly.join(anomaly_counts, HOURLY_KEY, "left")
        .fillna({"anomaly_count": 0})
        .select(*HOURLY)
    )


def hourly_anomaly_counts(scores: DataFrame) -> DataFrame:
    """Return the ``anomaly_count`` for each cell and UTC hour with at least one anomaly."""
    return aggregate_by(
        with_hour(scores.filter("is_anomaly")), HOURLY_KEY, anomaly_count="count(*)"
    )


def _aggregate_hourly(df: DataFrame, gathered: str) -> DataFrame:
    latencies = f"sort_array(collect_list(IF({gathered}, latency_ms, NULL)))"
    hourly = aggregate_by(df, HOURLY_KEY, **_HOURLY_AGGREGATES, latencies=latencies)
    return extend(hourly, p95_latency_ms=percentile_of_sorted("latencies", _P95)).drop(
        "latencies"
    )


def _aggregate_hourly_with_skew(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    flagged = flag_known_keys(df, skewed_keys, HOURLY_KEY, "is_flood")
    skewed_p95 = bracketed_percentile(
        flagged.filter("is_flood"), HOURLY_KEY, "latency_ms", _P95, "p95"
    )
    hourly = _aggregate_hourly(flagged, gathered="NOT is_flood").join(
        skewed_p95, HOURLY_KEY, "left"
    )
    return extend(hourly, p95_latency_ms="coalesce(p95_latency_ms, p95)")


def anomalies_by_site(scores: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the anomalies of known cells, with ``site_id`` looked up from the topology."""
    anomalies = join_dimension(
        scores.filter("is_anomaly"), cells.select("cell_id", "site_id"), ["cell_id"]
    )
    return anomalies.select("site_id", "event_ts", "is_anomaly")


def daily_sites(
    measurements: DataFrame,
    site_anomalies: DataFrame,
    report_period: timedelta = REPORT_PERIOD,
) -> DataFrame:
    """Aggregate measurements by reported site and UTC day: means, peak users, outage and anomalies.

    ``site_anomalies`` is the output of :func:`anomalies_by_site`. Each DOWN report counts as one
    ``report_period`` of outage. Both inputs may be streaming DataFrames.
    """
    combined = extend(
        with_day(union_by_name(measurements, site_anomalies)),
        reports="int(is_anomaly IS NULL)",
        down_reports="int(network_status = 'DOWN')",
        flags="int(is_anomaly IS NOT NULL)",
    )
    if not combined.isStreaming:
        # min() on a string forces a sort-based aggregate, so pre-aggregate to reduce its input.
        combined = aggregate_by(combined, [*DAILY_KEY, "region"], **_DAILY_AGGREGATES)
    totals = aggregate_by(
        combined, DAILY_KEY, region="min(region)", **_DAILY_AGGREGATES
    )
    return totals.filter("reports > 0").selectExpr(
        *DAILY_KEY,
        "region",
        *(f"{name} / reports AS avg_{name}" for name in _MEAN_COLUMNS),
        "active_users AS max_active_users",
        f"down_reports * {report_period.total_seconds()}D / 60 AS outage_minutes",
        "flags AS anomaly_count",
    )
