"""Build alerts with a severity and an explanation from flagged anomaly scores."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from mastwatch.functions import rules
from mastwatch.operators.explanations import explain
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_dimension
from mastwatch.operators.slices import filter_trailing_window
from mastwatch.operators.topology import with_capacity
from mastwatch.schemas import ALERT_METRICS, EXPLANATION, MEASUREMENT, MEASUREMENT_KEY
from mastwatch.settings import AlertPolicy

# 96-bit hash of the measurement key: stable across retries, with negligible collision risk.
ALERT_ID = (
    "'ALT-' || upper(left(sha2(unix_micros(event_ts) || '@' || cell_id, 256), 24))"
)


def with_context(
    anomalies: DataFrame, measurements: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join each anomaly to its measurement and cell capacity, dropping it if either is missing."""
    detail_cols = [name for name in anomalies.columns if name not in MEASUREMENT_KEY]
    joined = anomalies.join(measurements.select(*MEASUREMENT), MEASUREMENT_KEY)
    return with_capacity(joined, cells).select(
        *MEASUREMENT, "max_capacity_users", *detail_cols
    )


def exclude_alerted(df: DataFrame, alerts: DataFrame) -> DataFrame:
    alerted_keys = alerts.filter("cell_id IS NOT NULL").select(*MEASUREMENT_KEY)
    return df.join(alerted_keys, MEASUREMENT_KEY, "left_anti")


def get_cells_in_cooldown(
    alerts: DataFrame, as_of: datetime, cooldown: timedelta
) -> DataFrame:
    """Return the cells in cooldown at ``as_of``, with the creation time of their latest alert."""
    recent_alerts = filter_trailing_window(
        alerts, "created_ts", as_of, cooldown
    ).filter("cell_id IS NOT NULL")
    return aggregate_by(recent_alerts, ["cell_id"], last_alert_ts="max(created_ts)")


def exclude_cells_in_cooldown(
    df: DataFrame, alerts: DataFrame, as_of: datetime, cooldown: timedelta
) -> DataFrame:
    cells_in_cooldown = get_cells_in_cooldown(alerts, as_of, cooldown).select("cell_id")
    return join_dimension(df, cells_in_cooldown, ["cell_id"], "left_anti")


def get_open_anomalies(
    scores: DataFrame, measurements: DataFrame, cells: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per flagged measurement that has no alert, with its lowest flagged score."""
    anomalies = aggregate_by(
        scores.filter("is_anomaly"), MEASUREMENT_KEY, anomaly_score="min(anomaly_score)"
    )
    return with_context(exclude_alerted(anomalies, alerts), measurements, cells)


def get_alert_candidates(
    scores: DataFrame,
    measurements: DataFrame,
    cells: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Return the open anomalies in the lookback window whose cell is not in cooldown.

    Candidates do not suppress each other, so one cell can have several.
    """
    recent_scores, recent_measurements, recent_alerts = (
        filter_trailing_window(df, "event_ts", as_of, policy.lookback)
        for df in (scores, measurements, alerts)
    )
    open_anomalies = get_open_anomalies(
        recent_scores, recent_measurements, cells, recent_alerts
    )
    return exclude_cells_in_cooldown(open_anomalies, alerts, as_of, policy.cooldown)


def with_severity(anomalies: DataFrame) -> DataFrame:
    """Add the ``severity`` and ``needs_ticket`` columns."""
    return extend(
        extend(anomalies, severity=rules.severity()), needs_ticket=rules.NEEDS_TICKET
    )


def build_alerts(anomalies: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Build alert table rows from anomalies that have context columns and a ``created_ts``."""
    return explain(anomalies, baselines).selectExpr(
        f"{ALERT_ID} AS alert_id",
        "event_ts",
        "site_id",
        "cell_id",
        f"{rules.severity()} AS severity",
        "possible_cause AS alert_type",
        f"struct({', '.join(ALERT_METRICS)}) AS metrics",
        "anomaly_score",
        "created_ts",
        "possible_cause",
        f"struct({', '.join(EXPLANATION)}, string(NULL) AS llm_summary) AS evidence",
        "recommended_action",
    )
