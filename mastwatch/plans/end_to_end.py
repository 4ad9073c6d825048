"""End-to-end pipeline from raw messages to tickets, run once or as concurrent streaming services."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs import alerting, detection, rollups
from mastwatch.operators.detection import filter_by_version
from mastwatch.operators.funnel import build_funnel
from mastwatch.operators.joins import join_facts
from mastwatch.operators.quality import log_extent
from mastwatch.plans.defaults import AS_OF, LOG_END, MODEL
from mastwatch.plans.ingestion.streams import ingest_metrics_stream
from mastwatch.schemas import DAILY_KEY, MEASUREMENT_KEY
from mastwatch.session import stage_to_parquet, run_concurrently
from mastwatch.settings import AlertPolicy, ModelSettings
from mastwatch.sources.replay import ReplayPace
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Source, open_warehouse
from mastwatch.streaming.alerting import advance_clock
from mastwatch.streaming.services import LiveServices, TriggerIntervals

# Replay runs much faster than real time, so the services use shorter trigger intervals.
REPLAY_TRIGGER_INTERVALS = TriggerIntervals(
    ingestion=timedelta(milliseconds=20),
    scoring=timedelta(milliseconds=200),
    rollups=timedelta(milliseconds=600),
    alerting=timedelta(milliseconds=200),
)


def messages_to_tickets(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = LOG_END,
    settings: ModelSettings = MODEL,
    policy: AlertPolicy = AlertPolicy(),
    pace: ReplayPace = ReplayPace(min_batches=1),
) -> DataFrame:
    """Train, ingest, score, roll up and alert; return the outcome for each ingested measurement.

    Each step picks up its own pending work, so an interrupted pipeline can simply be rerun.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    model = detection.load_or_train(warehouse, settings)
    ingested = ingest_metrics_stream(spark, warehouse, pace=pace)
    detection.score_backlog(warehouse, [model], as_of)
    run_concurrently(
        spark,
        lambda: rollups.rebuild_hourly(warehouse),
        lambda: rollups.rebuild_daily(warehouse),
        lambda: alerting.poll(warehouse, as_of, policy),
    )
    scores = filter_by_version(
        warehouse.read("anomaly_scores", TimeRange.of_cells(ingested)), model.version
    )
    alerts = warehouse.read("alerts").select(
        *MEASUREMENT_KEY, "severity", "ticket_number"
    )
    predictions = scores.select(
        *MEASUREMENT_KEY, "forced", "anomaly_score", "is_anomaly"
    )
    ingested_predictions = join_facts(
        predictions, ingested, MEASUREMENT_KEY, "left_semi"
    )
    return ingested_predictions.join(alerts, MEASUREMENT_KEY, "left")


def run_live_services(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    since: datetime = AS_OF,
    settings: ModelSettings = MODEL,
    periods: TriggerIntervals = REPLAY_TRIGGER_INTERVALS,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay the message log through all four streaming services and summarize their output.

    The result has, per site and day, the measurement-to-ticket funnel for the live model, joined
    with the daily rollup's anomaly count and outage minutes.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    _, replay = run_concurrently(
        spark,
        lambda: detection.load_or_train(warehouse, settings),
        lambda: warehouse.replay("metric_messages", "ingestion", pace),
    )
    extent = stage_to_parquet(log_extent(warehouse.read("metric_messages")))
    # Log timestamps drive the clock during replay; it then jumps ahead to flush pending alerts.
    with LiveServices(
        replay.stream(),
        warehouse,
        since,
        settings,
        periods,
        clock=None,
        log_extent=lambda: extent,
    ) as services:
        services.start()
        while replay.release_next():
            services.queries["ingestion"].processAllAvailable()
        services.drain()
        advance_clock(warehouse, datetime.max)
        services.drain()
    funnel = build_funnel(
        warehouse.read("cell_metrics"),
        filter_by_version(warehouse.read("anomaly_scores"), settings.version),
        *warehouse.read_all("alerts", "tickets"),
    )
    daily = warehouse.read("daily_sites").select(
        *DAILY_KEY, "anomaly_count", "outage_minutes"
    )
    return funnel.join(daily, DAILY_KEY, "left")
