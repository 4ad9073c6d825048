"""Network-wide listings of recent records, and per-cell drill-down queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs.alerting import add_llm_summary
from mastwatch.operators import listings
from mastwatch.operators.features import compute_normal_baselines
from mastwatch.operators.slices import filter_by_values
from mastwatch.plans.defaults import AS_OF
from mastwatch.settings import DEFAULT_LIST_LIMIT
from mastwatch.sources.replay import ReplayPace, run_replays
from mastwatch.sources.services import resolve_llm
from mastwatch.sources.warehouse import Source, open_warehouse
from mastwatch.streaming.analytics import start_latest_metrics

# Cell IDs to filter by; None selects all cells.
CellIds = Sequence[str] | None


def recent_alerts(
    spark: SparkSession, source: Source, limit: int = DEFAULT_LIST_LIMIT
) -> DataFrame:
    """Return the most recent alerts with their cause and ticket."""
    return listings.recent_alerts(open_warehouse(spark, source).read("alerts"), limit)


def recent_tickets(
    spark: SparkSession, source: Source, limit: int = DEFAULT_LIST_LIMIT
) -> DataFrame:
    """Return the most recent help desk tickets."""
    return listings.recent_tickets(open_warehouse(spark, source).read("tickets"), limit)


def recent_anomalies(
    spark: SparkSession, source: Source, limit: int = DEFAULT_LIST_LIMIT
) -> DataFrame:
    """Return the most recent anomalous scores."""
    return listings.recent_anomalies(
        open_warehouse(spark, source).read("anomaly_scores"), limit
    )


def recent_metrics(
    spark: SparkSession, source: Source, limit: int = DEFAULT_LIST_LIMIT
) -> DataFrame:
    """Return the most recent measurements."""
    return listings.recent_metrics(
        open_warehouse(spark, source).read("cell_metrics"), limit
    )


def cell_history(
    spark: SparkSession,
    source: Source,
    cell_ids: CellIds = None,
    length: int = listings.HISTORY_LENGTH,
) -> DataFrame:
    """Return each cell's latest measurements, numbered oldest first, for sparklines."""
    return listings.cell_history(
        *_read_for_cells(spark, source, cell_ids, "cell_metrics"), length
    )


def latest_cell_metrics(
    spark: SparkSession, source: Source, cell_ids: CellIds = None
) -> DataFrame:
    """Return each cell's latest measurement and capacity."""
    return listings.latest_metrics(
        *_read_for_cells(spark, source, cell_ids, "cell_metrics", "cells")
    )


def stream_latest_cell_metrics(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay measurements in arrival order and return the latest measurement for each cell."""
    warehouse = open_warehouse(spark, source, out_dir)
    replay = warehouse.replay("cell_metrics", "latest_metrics", pace)
    run_replays(start_latest_metrics(replay.stream(), warehouse), replay)
    return warehouse.read("latest_cell_metrics")


def latest_cell_scores(
    spark: SparkSession, source: Source, cell_ids: CellIds = None
) -> DataFrame:
    """Return each cell's latest score, whether or not it is anomalous."""
    return listings.latest_scores(
        *_read_for_cells(spark, source, cell_ids, "anomaly_scores")
    )


def latest_cell_alerts(
    spark: SparkSession, source: Source, cell_ids: CellIds = None
) -> DataFrame:
    """Return each cell's most recently created alert."""
    return listings.latest_alerts(*_read_for_cells(spark, source, cell_ids, "alerts"))


def cell_analysis(
    spark: SparkSession,
    source: Source,
    cell_ids: CellIds = None,
    as_of: datetime = AS_OF,
    model: str | None = None,
) -> DataFrame:
    """Explain each cell's current state, with its recent history, latest score and latest alert.

    The explanation uses the cell's baseline and includes an LLM summary if an LLM is configured.
    """
    warehouse = open_warehouse(spark, source)
    tables = ("cell_metrics", "cells", "incidents", "anomaly_scores", "alerts")
    measurements, cells, incidents, scores, alerts = _read_for_cells(
        spark, warehouse, cell_ids, *tables
    )
    baselines = compute_normal_baselines(measurements, cells, incidents)
    analysis = listings.cell_analysis(
        measurements, cells, scores, alerts, as_of, baselines
    )
    return add_llm_summary(analysis, resolve_llm(warehouse, model=model))


def _read_for_cells(
    spark: SparkSession, source: Source, cell_ids: CellIds, *tables: str
) -> list[DataFrame]:
    warehouse = open_warehouse(spark, source)
    return [
        filter_by_values(df, cell_id=cell_ids) for df in warehouse.read_all(*tables)
    ]
