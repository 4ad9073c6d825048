"""Data quality queries for the ingestion dashboard."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import quality
from mastwatch.plans.defaults import AS_OF, INGESTION_VIEW
from mastwatch.plans.ingestion.messages import judged_log, read_dedup_candidates
from mastwatch.session import checkpoint_reliably, run_concurrently
from mastwatch.settings import DashboardView
from mastwatch.sources.warehouse import Source, Warehouse, open_warehouse


def quality_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the valid, invalid (by error class) and duplicate messages in the log."""
    warehouse = open_warehouse(spark, source)
    return quality.message_counts(
        judged_log(warehouse), read_dedup_candidates(warehouse)
    )


def data_freshness(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the age of the latest measurement, overall and per cell, to identify stale cells."""
    measurements, cells = open_warehouse(spark, source).read_all(
        "cell_metrics", "cells"
    )
    return quality.freshness(measurements, cells, as_of)


def consumer_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the consumer lag, in messages, at each poll."""
    return quality.consumer_lag(open_warehouse(spark, source).read("consumer_offsets"))


def latest_quality_snapshots(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the latest quality snapshots; the first one populates the dashboard tiles."""
    return quality.latest_snapshots(
        _read_or_build_snapshots(open_warehouse(spark, source)), count
    )


def quality_series(
    spark: SparkSession, source: Source, view: DashboardView = INGESTION_VIEW
) -> DataFrame:
    """Return ingestion rate, lag, latency and cumulative errors over the view's time range."""
    return quality.snapshot_series(
        _read_or_build_snapshots(open_warehouse(spark, source)), view.start, view.end
    )


def _read_or_build_snapshots(warehouse: Warehouse) -> DataFrame:
    """Read the stored snapshots, or build them from the log if ingestion has not run yet."""
    snapshot_table = warehouse["quality_snapshots"]
    if not snapshot_table.is_new():
        return snapshot_table.read()
    start_time = time.monotonic()
    validated, dedup_candidates, latest_event_ts = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_reliably(
            judged_log(warehouse).select(*quality.VALIDATION_RESULT_COLUMNS)
        ),
        lambda: read_dedup_candidates(warehouse),
        lambda: quality.latest_event_time(warehouse.read("cell_metrics")),
    )
    return quality.build_snapshots(
        quality.period_counts(
            validated, quality.find_new_measurement_keys(validated, dedup_candidates)
        ),
        snapshot_table.read(),
        quality.consumer_lag(warehouse.read("consumer_offsets")),
        latest_event_ts,
        seconds_spent=time.monotonic() - start_time,
    )
