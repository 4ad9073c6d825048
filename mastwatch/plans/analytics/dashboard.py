"""Queries for the panels of the network operations dashboard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions import times
from mastwatch.operators import health, kpis, rollups, slices
from mastwatch.plans.defaults import AS_OF, NETWORK_VIEW, REGIONAL_5G_VIEW
from mastwatch.schemas import MEASUREMENT
from mastwatch.settings import HEALTH_WINDOW, DashboardView
from mastwatch.sources.replay import ReplayPace, run_replays
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Source, open_warehouse
from mastwatch.streaming.analytics import start_network_health


def network_health(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the last 15 minutes in one row: active cells, availability, means and new alerts."""
    warehouse = open_warehouse(spark, source)
    recent = warehouse.read("cell_metrics", TimeRange.since(as_of - HEALTH_WINDOW))
    return kpis.network_health(recent, warehouse.read("alerts"), as_of)


def stream_network_health(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay measurements in arrival order and return rolling 15-minute health for each minute."""
    warehouse = open_warehouse(spark, source, out_dir)
    replay = warehouse.replay("cell_metrics", "network_health", pace)
    run_replays(start_network_health(replay.stream(), warehouse), replay)
    return health.compute_health_metrics(warehouse.read("health_minutes"))


def dashboard_tiles(
    spark: SparkSession, source: Source, view: DashboardView = NETWORK_VIEW
) -> DataFrame:
    """Return a view's six headline KPIs, by default for the whole network's last 12 hours."""
    warehouse = open_warehouse(spark, source)
    time_range = TimeRange.between(view.start, view.end)
    facts = warehouse.read_all("cell_metrics", "anomaly_scores", span=time_range)
    return kpis.dashboard_tiles(*facts, warehouse.read("incidents"), view)


def regional_dashboard_tiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six headline KPIs with the region and technology filters applied."""
    return dashboard_tiles(spark, source, REGIONAL_5G_VIEW)


def slice_metrics(
    spark: SparkSession, source: Source, view: DashboardView = REGIONAL_5G_VIEW
) -> DataFrame:
    """Return the measurements that match a view's filters."""
    return slices.filter_by_view(
        _read(spark, source, "cell_metrics", view), view
    ).select(*MEASUREMENT)


def minute_series(
    spark: SparkSession, source: Source, view: DashboardView = NETWORK_VIEW
) -> DataFrame:
    """Return mean latency, throughput, packet loss and users per minute."""
    return kpis.minute_series(_read(spark, source, "cell_metrics", view), view)


def anomalies_per_minute(
    spark: SparkSession, source: Source, view: DashboardView = NETWORK_VIEW
) -> DataFrame:
    """Count anomalous scores per minute."""
    return kpis.anomalies_per_minute(_read(spark, source, "anomaly_scores", view), view)


def worst_cell_hours(
    spark: SparkSession,
    source: Source,
    view: DashboardView = NETWORK_VIEW,
    count: int = 20,
) -> DataFrame:
    """Return the cell-hours with the highest p95 latency, using the hourly rollup if it exists."""
    warehouse = open_warehouse(spark, source)
    time_range = TimeRange.between(view.start, view.end).widened(times.HOUR)
    if warehouse["hourly_cells"].is_new():
        facts = warehouse.read_all("cell_metrics", "anomaly_scores", span=time_range)
        return kpis.worst_cell_hours(rollups.hourly_cells(*facts), view, count)
    return kpis.worst_cell_hours(
        warehouse.read("hourly_cells", time_range), view, count
    )


def top_latency_cells(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    lookback: timedelta = kpis.RANKING_WINDOW,
    count: int = 10,
) -> DataFrame:
    """Return the cells with the highest mean latency in the lookback window."""
    recent = open_warehouse(spark, source).read(
        "cell_metrics", TimeRange.since(as_of - lookback)
    )
    return kpis.top_latency_cells(recent, as_of, lookback, count)


def top_loss_sites(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    lookback: timedelta = kpis.RANKING_WINDOW,
    count: int = 10,
) -> DataFrame:
    """Return the sites with the highest mean packet loss in the lookback window."""
    recent = open_warehouse(spark, source).read(
        "cell_metrics", TimeRange.since(as_of - lookback)
    )
    return kpis.top_loss_sites(recent, as_of, lookback, count)


def anomalies_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count anomalies per region over the full history, worst region first."""
    tables = open_warehouse(spark, source).read_all("anomaly_scores", "cell_metrics")
    return kpis.anomalies_by_region(*tables)


def throughput_by_technology(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean 4G and 5G throughput over the full history."""
    return kpis.throughput_by_technology(
        open_warehouse(spark, source).read("cell_metrics")
    )


def latency_by_user_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate latency by load, in buckets of 150 active users."""
    return kpis.latency_by_user_bucket(
        open_warehouse(spark, source).read("cell_metrics")
    )


def _read(
    spark: SparkSession, source: Source, table: str, view: DashboardView
) -> DataFrame:
    return open_warehouse(spark, source).read(
        table, TimeRange.between(view.start, view.end)
    )
