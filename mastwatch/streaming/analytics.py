"""Streaming updates to rollups and dashboard tables, including arbitrarily late measurements and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.jobs.rollups import (
    recount_daily,
    recount_hourly,
    refresh_daily,
    refresh_hourly,
)
from mastwatch.operators import health, rollups
from mastwatch.operators.joins import union_by_name
from mastwatch.operators.ranking import latest_per_key
from mastwatch.operators.topology import with_capacity
from mastwatch.schemas import MEASUREMENT, MEASUREMENT_KEY
from mastwatch.session import checkpoint_reliably, run_concurrently
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import runner
from mastwatch.streaming.runner import ZERO_INTERVAL, Trigger

_IS_MEASUREMENT = "is_anomaly IS NULL"


def _union_rollup_inputs(measurements: DataFrame, scores: DataFrame) -> DataFrame:
    """Union measurements with anomalous scores. Other scores do not affect the rollups."""
    return union_by_name(measurements, scores.filter("is_anomaly"))


def start_hourly_rollup(
    measurements: DataFrame,
    scores: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = ZERO_INTERVAL,
) -> StreamingQuery:
    """Maintain ``hourly_cells`` from two streams that are not yet stored in the warehouse.

    An exact percentile needs every value in the hour, and late data can update any hour. Rows are
    therefore stored in tables rather than in streaming state, and affected hours are recomputed.
    """

    def append_and_refresh(changes: DataFrame, token: str) -> None:
        appended_dfs = run_concurrently(
            warehouse.spark,
            lambda: warehouse["cell_metrics"].append(
                changes.filter(_IS_MEASUREMENT), token
            ),
            lambda: warehouse["anomaly_scores"].append(
                changes.filter("is_anomaly"), token
            ),
        )
        refresh_hourly(warehouse, union_by_name(*appended_dfs), token)

    changes = _union_rollup_inputs(measurements, scores)
    return runner.start(
        changes, warehouse, "hourly_rollup", append_and_refresh, trigger
    )


def start_daily_rollup(
    measurements: DataFrame,
    scores: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = ZERO_INTERVAL,
) -> StreamingQuery:
    """Maintain ``daily_sites`` from two streams, with one state row per site and day."""
    anomalies = rollups.anomalies_by_site(scores, warehouse.read("cells"))
    daily = rollups.daily_sites(measurements, anomalies)
    upsert = warehouse["daily_sites"].upsert
    return runner.start(daily, warehouse, "daily_rollup", upsert, trigger, "update")


def start_rollup_refresh(
    warehouse: Warehouse, trigger: Trigger = ZERO_INTERVAL
) -> StreamingQuery:
    """Refresh the hourly and daily rollups as other jobs append to the warehouse tables."""

    def refresh(changes: DataFrame, token: str) -> None:
        measurements = changes.filter(_IS_MEASUREMENT)
        anomalies = changes.filter("is_anomaly").drop("site_id")
        row_count, anomaly_count = changes.selectExpr(
            "count(*)", "count(is_anomaly)"
        ).first()
        if row_count > anomaly_count:
            run_concurrently(
                warehouse.spark,
                lambda: refresh_hourly(warehouse, measurements, token),
                lambda: refresh_daily(
                    warehouse, measurements, anomalies.limit(0), token
                ),
            )
        if anomaly_count:
            run_concurrently(
                warehouse.spark,
                lambda: recount_hourly(warehouse, anomalies, f"{token}.flags"),
                lambda: recount_daily(warehouse, anomalies, f"{token}.flags"),
            )

    changes = _union_rollup_inputs(
        warehouse["cell_metrics"].stream(), warehouse["anomaly_scores"].stream()
    )
    changed_keys = changes.select(*MEASUREMENT_KEY, "site_id", "is_anomaly")
    return runner.start(
        changed_keys,
        warehouse,
        "rollup_refresh",
        runner.with_cached_batch(refresh),
        trigger,
    )


def start_latest_metrics(
    measurements: DataFrame, warehouse: Warehouse, trigger: Trigger = ZERO_INTERVAL
) -> StreamingQuery:
    """Upsert each known cell's latest measurement into ``latest_cell_metrics``."""

    def upsert(updates: DataFrame, token: str) -> None:
        enriched = with_capacity(updates, warehouse.read("cells"))
        warehouse["latest_cell_metrics"].upsert(enriched, token)

    latest = latest_per_key(
        measurements.select(*MEASUREMENT), ["cell_id"], ["event_ts"]
    )
    return runner.start(latest, warehouse, "latest_metrics", upsert, trigger, "update")


def start_network_health(
    measurements: DataFrame, warehouse: Warehouse, trigger: Trigger = ZERO_INTERVAL
) -> StreamingQuery:
    """Maintain the sliding-window totals in ``health_minutes``.

    ``health_cells`` tracks the cells already counted in each window, so the distinct count stays
    exact while each batch only increments the windows it affects.
    """

    def update_totals(batch: DataFrame, token: str) -> None:
        window_cells = checkpoint_reliably(health.get_window_cells(batch))
        new_cells = warehouse["health_cells"].insert_absent(
            window_cells, token, TimeRange.of(window_cells, "as_of")
        )
        totals_table = warehouse["health_minutes"]
        totals_table.upsert(
            health.add_to_totals(totals_table.read(), batch, new_cells), token
        )

    return runner.start(
        health.select_input_columns(measurements),
        warehouse,
        "network_health",
        update_totals,
        trigger,
    )
