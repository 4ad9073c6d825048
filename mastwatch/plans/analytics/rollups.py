"""Hourly and daily rollups in batch and streaming mode, plus approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs import ingestion, rollups
from mastwatch.operators import sketches, validation
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.rollups import with_hour
from mastwatch.plans.ingestion.messages import judged_log
from mastwatch.schemas import HOURLY, HOURLY_KEY
from mastwatch.session import checkpoint_reliably, run_concurrently
from mastwatch.sources.replay import ReplayPace, Replay, run_replays
from mastwatch.sources.warehouse import Source, Warehouse, open_warehouse
from mastwatch.streaming import analytics


def rollup_hourly_cells(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly rollup per cell: means, exact p95 latency, peak users and counts."""
    warehouse = open_warehouse(spark, source, out_dir)
    rollups.rebuild_hourly(warehouse)
    return warehouse.read("hourly_cells")


def rollup_daily_sites(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the daily rollup per site: means, peak users, outage minutes and anomalies."""
    warehouse = open_warehouse(spark, source, out_dir)
    rollups.rebuild_daily(warehouse)
    return warehouse.read("daily_sites")


def refresh_rollups_after_ingest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the message log and recompute only the cell-hours that have new measurements.

    Returns those cell-hours, with ``rows_added`` and whether each was 'updated' or 'inserted'.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    if warehouse["hourly_cells"].is_new():
        rollups.rebuild_hourly(warehouse)
    existing_hours = warehouse.read("hourly_cells").selectExpr(
        *HOURLY_KEY, "true AS was_known"
    )
    valid = checkpoint_reliably(
        judged_log(warehouse).filter(validation.IS_VALID).drop("msg_key", "msg_value")
    )
    ingestion.store_measurements(warehouse, valid, ingestion.get_event_span(valid))
    new_measurements = rollups.update_hourly_incrementally(warehouse)
    added_counts = aggregate_by(
        with_hour(new_measurements), HOURLY_KEY, rows_added="count(*)"
    )
    changed_hours = warehouse.read("hourly_cells").join(added_counts, HOURLY_KEY)
    return changed_hours.join(existing_hours, HOURLY_KEY, "left").selectExpr(
        *HOURLY, "rows_added", "IF(was_known, 'updated', 'inserted') AS change"
    )


def stream_hourly_rollup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay measurements and scores in arrival order and return the resulting hourly rollup."""
    warehouse = open_warehouse(spark, source, out_dir)
    sandbox = warehouse.sandbox("hourly_rollup")
    replays = _replay_facts(warehouse, "hourly_rollup", pace)
    run_replays(
        analytics.start_hourly_rollup(
            *(replay.stream() for replay in replays), sandbox
        ),
        *replays,
    )
    return sandbox.read("hourly_cells")


def stream_daily_rollup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay measurements and scores in arrival order and return the resulting daily rollup."""
    warehouse = open_warehouse(spark, source, out_dir)
    sandbox = warehouse.sandbox("daily_rollup", shared=["cells"])
    replays = _replay_facts(warehouse, "daily_rollup", pace)
    run_replays(
        analytics.start_daily_rollup(*(replay.stream() for replay in replays), sandbox),
        *replays,
    )
    return sandbox.read("daily_sites")


def _replay_facts(
    warehouse: Warehouse, consumer_name: str, pace: ReplayPace
) -> list[Replay]:
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.replay("cell_metrics", consumer_name, pace),
        lambda: warehouse.replay("anomaly_scores", consumer_name, pace),
    )


def approx_hourly_p95(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each cell's hourly p95 latency in bounded memory."""
    return sketches.hourly_cell_p95(open_warehouse(spark, source).read("cell_metrics"))


def approx_region_latency_p95(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily p95 latency per region and technology; hourly p95s cannot be averaged."""
    return sketches.daily_region_p95(open_warehouse(spark, source).read("cell_metrics"))


def approx_active_cells(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert a sketch per region and hour, and use them to estimate hourly and daily active cells."""
    warehouse = open_warehouse(spark, source, out_dir)
    table = warehouse["active_cell_sketches"]
    table.upsert(sketches.active_cell_sketches(warehouse.read("cell_metrics")))
    return sketches.active_cells_by_period(table.read())
