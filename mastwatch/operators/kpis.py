"""KPIs, time series and rankings for the network operations dashboard."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import times
from mastwatch.functions.numbers import round_half_up
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.incidents import get_active_incidents
from mastwatch.operators.joins import cross_join_summaries
from mastwatch.operators.ranking import number_rows, top_n
from mastwatch.operators.slices import between, filter_by_view, filter_trailing_window
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.settings import HEALTH_WINDOW, DashboardView

RANKING_WINDOW = timedelta(hours=6)

_AVAILABILITY_PCT = "try_divide(100D * count_if(network_status = 'UP'), count(*))"
_MINUTE = f"{times.floor_to('event_ts', times.MINUTE)} AS minute_ts"


def network_health(
    measurements: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    window: timedelta = HEALTH_WINDOW,
) -> DataFrame:
    """Summarize the trailing window in one row: active cells, availability, averages and alerts."""
    traffic_kpis = aggregate_by(
        filter_trailing_window(measurements, "event_ts", as_of, window),
        active_cells="count(DISTINCT cell_id)",
        health_pct=round_half_up(_AVAILABILITY_PCT, 1),
        avg_latency_ms=round_half_up("avg(latency_ms)", 1),
        avg_throughput_mbps=round_half_up("avg(throughput_mbps)", 1),
        avg_packet_loss_pct=round_half_up("avg(packet_loss_pct)", 2),
    )
    alert_count = aggregate_by(
        filter_trailing_window(alerts, "created_ts", as_of, window),
        active_alerts="count(*)",
    )
    return cross_join_summaries(traffic_kpis, alert_count)


def active_cells(measurements: DataFrame, view: DashboardView) -> DataFrame:
    """Count the distinct reporting cells.

    The view's cell filter is ignored, since applying it would just count the selected cells.
    """
    filtered = filter_by_view(measurements, replace(view, cell_ids=None))
    return aggregate_by(filtered, active_cells="count(DISTINCT cell_id)")


def service_levels(
    measurements: DataFrame, view: DashboardView, **extra_aggs: str
) -> DataFrame:
    """Compute availability, mean latency and mean throughput; null if the view has no rows."""
    return aggregate_by(
        filter_by_view(measurements, view),
        availability_pct=_AVAILABILITY_PCT,
        avg_latency_ms="avg(latency_ms)",
        avg_throughput_mbps="avg(throughput_mbps)",
        **extra_aggs,
    )


def active_incidents(incidents: DataFrame, as_of: datetime) -> DataFrame:
    return aggregate_by(
        get_active_incidents(incidents, as_of), active_incidents="count(*)"
    )


def anomaly_count(
    scores: DataFrame, measurements: DataFrame, view: DashboardView
) -> DataFrame:
    """Count anomalies with a measurement in the view's time range, regions and technologies."""
    anomalies = between(scores.filter("is_anomaly"), "event_ts", view.start, view.end)
    filtered = filter_by_view(measurements, _without_site_and_cell_filters(view))
    return aggregate_by(
        anomalies.join(filtered, MEASUREMENT_KEY), anomaly_count="count(*)"
    )


def dashboard_tiles(
    measurements: DataFrame,
    scores: DataFrame,
    incidents: DataFrame,
    view: DashboardView,
) -> DataFrame:
    """Return the six headline KPIs in one row. Active incidents are counted as of ``view.end``."""
    if view.cell_ids is None:
        traffic_kpis = [
            service_levels(measurements, view, active_cells="count(DISTINCT cell_id)")
        ]
    else:
        traffic_kpis = [
            active_cells(measurements, view),
            service_levels(measurements, view),
        ]
    tiles = cross_join_summaries(
        *traffic_kpis,
        active_incidents(incidents, view.end),
        anomaly_count(scores, measurements, view),
    )
    return tiles.select(
        "active_cells",
        "availability_pct",
        "active_incidents",
        "avg_latency_ms",
        "avg_throughput_mbps",
        "anomaly_count",
    )


def minute_series(measurements: DataFrame, view: DashboardView) -> DataFrame:
    """Return mean metrics per minute, in time order. Minutes without data are omitted."""
    metrics = ("latency_ms", "throughput_mbps", "packet_loss_pct", "active_users")
    avg_exprs = {f"avg_{metric}": f"avg({metric})" for metric in metrics}
    return aggregate_by(
        filter_by_view(measurements, view), [_MINUTE], **avg_exprs
    ).orderBy("minute_ts")


def anomalies_per_minute(scores: DataFrame, view: DashboardView) -> DataFrame:
    """Count network-wide anomalies per minute within the view's time range."""
    anomalies = between(scores.filter("is_anomaly"), "event_ts", view.start, view.end)
    return aggregate_by(anomalies, [_MINUTE], anomalies="count(*)").orderBy("minute_ts")


def worst_cell_hours(
    hourly: DataFrame, view: DashboardView, limit: int = 20
) -> DataFrame:
    """Return the cell-hours with the highest p95 latency in the view's regions and technologies."""
    cell_hours = filter_by_view(
        hourly, _without_site_and_cell_filters(view), "hour_ts"
    ).selectExpr(
        "cell_id",
        "hour_ts",
        "region",
        "technology",
        f"{round_half_up('p95_latency_ms', 1)} AS p95_latency_ms",
        f"{round_half_up('avg_packet_loss_pct', 2)} AS avg_packet_loss_pct",
        "max_active_users",
        "anomaly_count",
    )
    return top_n(cell_hours, limit, F.desc("p95_latency_ms"), "cell_id", "hour_ts")


def top_latency_cells(
    measurements: DataFrame,
    as_of: datetime,
    window: timedelta = RANKING_WINDOW,
    limit: int = 10,
) -> DataFrame:
    keys = ["cell_id", "region", "technology"]
    recent = filter_trailing_window(measurements, "event_ts", as_of, window)
    means = aggregate_by(
        recent, keys, avg_latency_ms=round_half_up("avg(latency_ms)", 2)
    )
    return top_n(means, limit, F.desc("avg_latency_ms"), *keys)


def top_loss_sites(
    measurements: DataFrame,
    as_of: datetime,
    window: timedelta = RANKING_WINDOW,
    limit: int = 10,
) -> DataFrame:
    keys = ["site_id", "region"]
    recent = filter_trailing_window(measurements, "event_ts", as_of, window)
    means = aggregate_by(
        recent, keys, avg_loss=round_half_up("avg(packet_loss_pct)", 3)
    )
    return top_n(means, limit, F.desc("avg_loss"), *keys)


def repeat_incidents(incidents: DataFrame, limit: int = 15) -> DataFrame:
    keys = ["cell_id", "incident_type"]
    counts = aggregate_by(incidents, keys, incident_count="count(*)")
    return top_n(counts, limit, F.desc("incident_count"), *keys)


def anomalies_by_region(scores: DataFrame, measurements: DataFrame) -> DataFrame:
    """Rank reported regions by anomaly count. Regions are free text, so cardinality may be high."""
    anomalies = scores.filter("is_anomaly").join(measurements, MEASUREMENT_KEY)
    counts = aggregate_by(anomalies, ["region"], anomalies="count(*)")
    ranked = number_rows(counts, "place", F.desc("anomalies"), "region")
    return ranked.selectExpr("region", "anomalies", "int(place) AS place")


def throughput_by_technology(measurements: DataFrame) -> DataFrame:
    avg_expr = round_half_up("avg(throughput_mbps)", 1)
    return aggregate_by(measurements, ["technology"], avg_throughput_mbps=avg_expr)


def latency_by_user_bucket(
    measurements: DataFrame,
    min_users: int = 0,
    max_users: int = 1200,
    num_buckets: int = 8,
) -> DataFrame:
    """Average latency by equal-width bucket of active users, with underflow and overflow buckets."""
    # Use integer division so rounding cannot put a boundary value in the previous bucket.
    bucket_index = f"(bigint(active_users) - {min_users}) * {num_buckets} DIV {max_users - min_users} + 1"
    bucket_expr = f"int(IF(active_users < {min_users}, 0, least({bucket_index}, {num_buckets + 1}))) AS user_bucket"
    return aggregate_by(
        measurements,
        [bucket_expr],
        avg_latency_ms=round_half_up("avg(latency_ms)", 1),
        samples="count(*)",
    )


def _without_site_and_cell_filters(view: DashboardView) -> DashboardView:
    """Return the view without site and cell filters, for panels that compare sites and cells."""
    return replace(view, site_ids=None, cell_ids=None)
