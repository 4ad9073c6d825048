"""Select alert candidates, classify their severity, explain them and raise alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs import alerting
from mastwatch.operators import alerts, cooldowns, explanations
from mastwatch.plans.defaults import AS_OF
from mastwatch.plans.detection.features import cell_baselines
from mastwatch.schemas import EXPLANATION, MEASUREMENT_KEY
from mastwatch.session import stage_to_parquet
from mastwatch.settings import LLM_TIMEOUT, AlertPolicy
from mastwatch.sources import exports
from mastwatch.sources.endpoints import Service
from mastwatch.sources.replay import ReplayPace, run_replays
from mastwatch.sources.services import resolve_llm
from mastwatch.sources.warehouse import Source, Warehouse, open_warehouse
from mastwatch.streaming.alerting import AlertEngine, start_strict_cooldown


def anomaly_context(spark: SparkSession, source: Source) -> DataFrame:
    """Join each anomalous score to its measurement and the cell's capacity."""
    warehouse = open_warehouse(spark, source)
    anomalies = warehouse.read("anomaly_scores").filter("is_anomaly")
    return alerts.with_context(
        anomalies.select(*MEASUREMENT_KEY, "model_version", "anomaly_score"),
        *warehouse.read_all("cell_metrics", "cells"),
    )


def alert_candidates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Return recent anomalies that have no alert yet and whose cell is not in cooldown."""
    return alerting.get_due_anomalies(open_warehouse(spark, source), as_of, policy)


def raise_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Run one poll: write and return alerts with explanations, opening tickets for severe ones."""
    new_alerts = alerting.poll(open_warehouse(spark, source, out_dir), as_of, policy)
    return new_alerts.select(
        *MEASUREMENT_KEY,
        "alert_id",
        "site_id",
        "severity",
        "alert_type",
        "possible_cause",
        "anomaly_score",
        "created_ts",
        "ticket_number",
        "sink",
    )


def classify_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the severity of each anomaly without an alert, and whether it needs a ticket."""
    classified = alerts.with_severity(_open_anomalies(open_warehouse(spark, source)))
    return classified.select(*MEASUREMENT_KEY, "severity", "needs_ticket")


def diagnose_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Diagnose each anomaly that has no alert, both with and without the cell's baseline."""
    warehouse = open_warehouse(spark, source)
    without_baseline = explanations.diagnose(_open_anomalies(warehouse))
    diagnosed = explanations.diagnose(
        without_baseline.withColumnRenamed("possible_cause", "cause_without_baseline"),
        _baseline_throughput(warehouse),
    )
    return diagnosed.select(
        *MEASUREMENT_KEY,
        "baseline_throughput",
        "possible_cause",
        "cause_without_baseline",
    )


def explain_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cause, evidence and recommended action for each anomaly without an alert."""
    warehouse = open_warehouse(spark, source)
    explained = explanations.explain(
        _open_anomalies(warehouse), _baseline_throughput(warehouse)
    )
    return explained.select(*MEASUREMENT_KEY, *EXPLANATION)


def cause_versus_incident(spark: SparkSession, source: Source) -> DataFrame:
    """Compare diagnosed causes with the labelled incident types."""
    warehouse = open_warehouse(spark, source)
    diagnosed = diagnose_causes(spark, warehouse)
    return explanations.compare_causes_to_incident_types(
        diagnosed, warehouse.read("incidents")
    )


def backtest_alert_cooldown(
    spark: SparkSession,
    source: Source,
    cooldown_minutes: Sequence[int] = cooldowns.BACKTEST_MINUTES,
) -> DataFrame:
    """Count the alerts each cell would have raised over the full history under each cooldown."""
    scores = open_warehouse(spark, source).read("anomaly_scores")
    return cooldowns.backtest(scores, cooldown_minutes)


def stream_alert_polls(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: AlertPolicy = AlertPolicy(),
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay scores through the alert engine, starting with no alerts, and return those raised."""
    warehouse = open_warehouse(spark, source, out_dir)
    sandbox = warehouse.sandbox("alert_polls", shared=["cells", "cell_metrics"])
    engine = AlertEngine(sandbox, policy)
    replay = warehouse.replay("anomaly_scores", "polls", pace)
    run_replays(engine.start(replay.stream()), replay)
    engine.advance()
    return sandbox.read("alerts").select(
        *MEASUREMENT_KEY, "created_ts", "site_id", "severity"
    )


def stream_alerts_strict_cooldown(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cooldown: timedelta = AlertPolicy.cooldown,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay scores and return at most one alert per cell per event-time cooldown period."""
    warehouse = open_warehouse(spark, source, out_dir)
    replay = warehouse.replay("anomaly_scores", "strict_cooldown", pace)
    run_replays(start_strict_cooldown(replay.stream(), warehouse, cooldown), replay)
    return warehouse.read("spaced_alerts")


def export_alerts_json(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export all alerts as JSON Lines and return each record with selected fields parsed back."""
    warehouse = open_warehouse(spark, source, out_dir)
    table = warehouse["alerts"]
    stored = table.read()
    # External consumers get a fixed schema that contains only the rule-based explanation.
    records = stored.withColumn(
        "evidence", stored["evidence"].dropFields("llm_summary")
    )
    export_path = exports.export_json(records, warehouse.root / "exports" / "alerts")
    return exports.read_json(export_path, table.spec.columns).selectExpr(
        "alert_id",
        "record",
        "size(json_object_keys(record)) AS member_count",
        "event_ts",
        "created_ts",
        "cell_id",
        "severity",
        "anomaly_score",
        "metrics.latency_ms",
        "evidence.evidence AS evidence_lines",
    )


def summarize_alerts_in_prose(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    writer: Service | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write and return a two-sentence summary of each alert.

    Uses an LLM if one is passed in, configured under ``spark.mastwatch.writer`` or recorded in
    ``model_replies``. Falls back to the rule-based text if there is no LLM or a call fails.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    alerting.summarize_alerts(warehouse, resolve_llm(warehouse, writer, model))
    return warehouse.read("alert_summaries")


def attach_alert_summaries(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    writer: Service | None = None,
    model: str | None = None,
    time_limit: timedelta = LLM_TIMEOUT,
) -> DataFrame:
    """Store an LLM summary on each alert that has an explanation, and return all explanations.

    The LLM is resolved as in :func:`summarize_alerts_in_prose`; ``model="off"`` disables it. The
    rule-based result is always preserved. If a call fails, ``llm_summary`` stays null until a
    later run.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    if llm := resolve_llm(warehouse, writer, model, time_limit):
        alerting.attach_summaries(warehouse, llm)
    explained = warehouse.read("alerts").select("alert_id", "evidence.*")
    return explained.withColumnRenamed("evidence", "evidence_lines")


def _open_anomalies(warehouse: Warehouse) -> DataFrame:
    tables = warehouse.read_all("anomaly_scores", "cell_metrics", "cells", "alerts")
    return alerts.get_open_anomalies(*tables)


def _baseline_throughput(warehouse: Warehouse) -> DataFrame:
    baselines = cell_baselines(warehouse.spark, warehouse)
    return stage_to_parquet(baselines.select("cell_id", "mean_throughput_mbps"))
