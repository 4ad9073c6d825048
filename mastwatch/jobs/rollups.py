"""Full rebuilds and incremental refreshes of the rollup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators import rollups
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.joins import fits_broadcast, join_dimension, union_by_name
from mastwatch.schemas import DAILY_KEY, HOURLY_KEY
from mastwatch.session import stage_to_parquet
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Warehouse


def rebuild_hourly(warehouse: Warehouse) -> None:
    """Recompute and upsert every cell-hour from the full history."""
    table = warehouse["hourly_cells"]
    _, token = table.unseen_rows_of(warehouse["cell_metrics"])
    table.upsert(
        rollups.hourly_cells(*warehouse.read_all("cell_metrics", "anomaly_scores")),
        token,
    )


def update_hourly_incrementally(warehouse: Warehouse) -> DataFrame:
    """Update the hourly rollup with the stored measurements it has not processed, and return them.

    Measurements from any run are picked up, so the next call recovers from an interrupted run.
    """
    unprocessed_df, token = warehouse["hourly_cells"].unseen_rows_of(
        warehouse["cell_metrics"]
    )
    refresh_hourly(warehouse, unprocessed_df, token)
    return unprocessed_df


def rebuild_daily(warehouse: Warehouse) -> None:
    """Recompute and upsert every site-day from the full history."""
    anomalies_df = rollups.anomalies_by_site(
        *warehouse.read_all("anomaly_scores", "cells")
    )
    warehouse["daily_sites"].upsert(
        rollups.daily_sites(warehouse.read("cell_metrics"), anomalies_df)
    )


def refresh_hourly(
    warehouse: Warehouse, changes_df: DataFrame, token: str | None = None
) -> None:
    """Recompute the cell-hours affected by ``changes_df``: already stored measurements or scores.

    The aggregates are computed from stored rows only, so the refresh is idempotent.
    """
    affected_keys_df = stage_to_parquet(
        rollups.with_hour(changes_df).select(*HOURLY_KEY).distinct()
    )
    span = TimeRange.of_cells(affected_keys_df, "hour_ts")
    fact_dfs = warehouse.read_all("cell_metrics", "anomaly_scores", span=span)
    warehouse["hourly_cells"].upsert(
        rollups.hourly_cells(*fact_dfs, only=affected_keys_df), token
    )


def refresh_daily(
    warehouse: Warehouse,
    new_measurements_df: DataFrame,
    new_scores_df: DataFrame,
    token: str | None = None,
) -> None:
    """Recompute the site-days affected by newly stored measurements and scores."""
    cells_df = warehouse.read("cells")
    changes_df = union_by_name(
        new_measurements_df, rollups.anomalies_by_site(new_scores_df, cells_df)
    )
    affected_keys_df = stage_to_parquet(
        aggregate_by(rollups.with_day(changes_df), DAILY_KEY, some_ts="min(event_ts)")
    )
    span = TimeRange.of(affected_keys_df, "some_ts").widened(times.DAY)
    measurements_df, scores_df = warehouse.read_all(
        "cell_metrics", "anomaly_scores", span=span
    )
    if fits_broadcast(affected_keys_df):
        measurements_df = join_dimension(
            rollups.with_day(measurements_df), affected_keys_df, DAILY_KEY, "left_semi"
        )
    daily_df = rollups.daily_sites(
        measurements_df, rollups.anomalies_by_site(scores_df, cells_df)
    )
    warehouse["daily_sites"].upsert(
        daily_df.join(affected_keys_df, DAILY_KEY, "left_semi"), token
    )


def recount_hourly(
    warehouse: Warehouse, new_scores_df: DataFrame, token: str | None = None
) -> None:
    """Recompute anomaly counts for the existing cell-hours affected by newly stored scores.

    Scores affect no other aggregate, so measurements are not read. A cell-hour that is not stored
    yet gets its count when its measurements are rolled up.
    """
    table = warehouse["hourly_cells"]
    span = TimeRange.of_cells(new_scores_df)
    counts_df = rollups.hourly_anomaly_counts(warehouse.read("anomaly_scores", span))
    table.upsert(
        _get_changed_anomaly_counts(table.read(span), counts_df, HOURLY_KEY), token
    )


def recount_daily(
    warehouse: Warehouse, new_scores_df: DataFrame, token: str | None = None
) -> None:
    """Recompute anomaly counts for existing site-days; see :func:`recount_hourly`."""
    table = warehouse["daily_sites"]
    span = TimeRange.of(new_scores_df, "event_ts").widened(times.DAY)
    anomalies_df = rollups.anomalies_by_site(
        warehouse.read("anomaly_scores", span), warehouse.read("cells")
    )
    counts_df = aggregate_by(
        rollups.with_day(anomalies_df), DAILY_KEY, anomaly_count="count(*)"
    )
    table.upsert(_get_changed_anomaly_counts(table.read(), counts_df, DAILY_KEY), token)


def _get_changed_anomaly_counts(
    existing_df: DataFrame, counts_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the existing rows whose ``anomaly_count`` has changed, with the updated count."""
    joined_df = existing_df.withColumnRenamed("anomaly_count", "stored_count").join(
        counts_df, key
    )
    return joined_df.filter("NOT anomaly_count <=> stored_count")
