"""Listings of each table's latest rows, and per-cell drill-down queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import times
from mastwatch.operators.explanations import explain
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.ranking import earliest_per_key, latest_per_key, top_n
from mastwatch.operators.topology import with_capacity
from mastwatch.schemas import (
    EXPLANATION,
    MEASUREMENT,
    MEASUREMENT_KEY,
    METRICS,
    MESSAGE_POSITION,
)
from mastwatch.settings import DEFAULT_LIST_LIMIT, MAX_LIST_LIMIT

HISTORY_LENGTH = 30

_METRIC_COLUMNS = [*METRICS, "network_status"]
_SCORE_COLUMNS = ["event_ts", "anomaly_score", "is_anomaly", "model_version"]
_ALERT_COLUMNS = [
    "alert_id",
    "severity",
    "possible_cause",
    "ticket_number",
    "sink",
    "created_ts",
]


def _get_latest_rows(
    df: DataFrame, limit: int, ts_col: str, *tie_breakers: str
) -> DataFrame:
    return top_n(df, min(limit, MAX_LIST_LIMIT), F.desc(ts_col), *tie_breakers)


def recent_alerts(alerts: DataFrame, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    projected = alerts.select(
        "alert_id",
        "event_ts",
        "site_id",
        "cell_id",
        "severity",
        "alert_type",
        "anomaly_score",
        "possible_cause",
        "ticket_number",
        "sink",
        "created_ts",
    )
    return _get_latest_rows(projected, limit, "created_ts", "alert_id")


def recent_tickets(tickets: DataFrame, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    return _get_latest_rows(tickets.drop("payload"), limit, "created_ts", "sys_id")


def recent_anomalies(scores: DataFrame, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    anomalies = scores.filter("is_anomaly").select("cell_id", *_SCORE_COLUMNS)
    return _get_latest_rows(anomalies, limit, "event_ts", "cell_id", "model_version")


def recent_metrics(
    measurements: DataFrame, limit: int = DEFAULT_LIST_LIMIT
) -> DataFrame:
    projected = measurements.select(
        *MEASUREMENT_KEY,
        "site_id",
        "region",
        "technology",
        "latency_ms",
        "throughput_mbps",
        "packet_loss_pct",
        "network_status",
    )
    return _get_latest_rows(projected, limit, "event_ts", "cell_id")


def recent_rejects(rejects: DataFrame, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    projected = rejects.select(
        "ingest_ts", "error_class", "error_reason", *MESSAGE_POSITION
    )
    return top_n(projected, limit, F.desc("ingest_ts"), *MESSAGE_POSITION)


def cell_history(
    measurements: DataFrame, rows_per_cell: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each cell's latest measurements, with ``place`` numbering them from 1, oldest first.

    Spark applies the rank limit in every task before the shuffle, so even a high-volume cell
    shuffles few rows.
    """
    ranked = extend(
        measurements.select(*MEASUREMENT_KEY, *_METRIC_COLUMNS),
        recency="row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC)",
    )
    position_expr = "int(count(*) OVER (PARTITION BY cell_id) - recency + 1) AS place"
    return ranked.filter(f"recency <= {rows_per_cell}").selectExpr(
        *MEASUREMENT_KEY, position_expr, *_METRIC_COLUMNS
    )


def latest_metrics(measurements: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the latest measurement and the capacity of each known cell."""
    latest = latest_per_key(
        measurements.select(*MEASUREMENT), ["cell_id"], ["event_ts"]
    )
    return with_capacity(latest, cells)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each cell's latest score, anomalous or not.

    Ties are broken by ``model_version`` in ascending lexicographic order.
    """
    projected = scores.select("cell_id", *_SCORE_COLUMNS)
    return earliest_per_key(
        projected, ["cell_id"], ["-unix_micros(event_ts)", "model_version"]
    )


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each cell's most recently created alert, breaking ties by smallest ``alert_id``."""
    cell_alerts = alerts.filter("cell_id IS NOT NULL").select(
        "cell_id", *_ALERT_COLUMNS
    )
    return earliest_per_key(
        cell_alerts, ["cell_id"], ["-unix_micros(created_ts)", "alert_id"]
    )


def cell_analysis(
    measurements: DataFrame,
    cells: DataFrame,
    scores: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Build one nested row per reporting cell with its history and latest metrics, score and alert.

    The current measurement gets an explanation whether or not it is anomalous.
    """
    current = explain(latest_metrics(measurements, cells), baselines).selectExpr(
        "cell_id",
        f"struct({', '.join(MEASUREMENT)}, max_capacity_users) AS current_metrics",
        f"struct({', '.join(EXPLANATION)}) AS explanation",
    )
    history = aggregate_by(
        cell_history(measurements),
        ["cell_id"],
        recent_history=f"sort_array(collect_list(struct(event_ts, {', '.join(_METRIC_COLUMNS)})))",
    )
    latest_score = latest_scores(scores).select(
        "cell_id", F.struct(*_SCORE_COLUMNS).alias("latest_score")
    )
    latest_alert = latest_alerts(alerts).select(
        "cell_id", F.struct(*_ALERT_COLUMNS).alias("latest_alert")
    )
    analysis = (
        current.join(history, "cell_id")
        .join(latest_score, "cell_id", "left")
        .join(latest_alert, "cell_id", "left")
    )
    return extend(analysis, as_of=times.timestamp_literal(as_of))
