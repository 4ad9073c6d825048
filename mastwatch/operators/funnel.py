"""Funnel metrics showing the drop-off at each stage from measurement to ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.functions import rules
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.joins import join_facts
from mastwatch.operators.rollups import with_day
from mastwatch.schemas import DAILY_KEY, MEASUREMENT_KEY


def build_funnel(
    measurements: DataFrame, scores: DataFrame, alerts: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Count the measurements that reached each funnel stage, per reported site and UTC day."""
    anomaly_flags = aggregate_by(scores, MEASUREMENT_KEY, is_flagged="max(is_anomaly)")
    ticketed_alerts = tickets.selectExpr("alert_id", "true AS has_ticket").distinct()
    alert_outcomes = alerts.join(ticketed_alerts, "alert_id", "left").selectExpr(
        *MEASUREMENT_KEY, f"{rules.NEEDS_TICKET} AS is_severe", "has_ticket"
    )
    scored = join_facts(measurements, anomaly_flags, MEASUREMENT_KEY, "left")
    enriched = scored.join(alert_outcomes, MEASUREMENT_KEY, "left")
    return aggregate_by(
        with_day(enriched),
        DAILY_KEY,
        measurements="count(*)",
        scored="count(is_flagged)",
        flagged="count_if(is_flagged)",
        alerted="count(is_severe)",
        severe="count_if(is_severe)",
        ticketed="count(has_ticket)",
    )
