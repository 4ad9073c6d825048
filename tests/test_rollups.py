"""Tests for building and refreshing the rollup tables."""

from __future__ import annotations

from mastwatch.jobs import rollups
from mastwatch.plans.analytics.dashboard import worst_cell_hours
from mastwatch.plans.analytics.rollups import refresh_rollups_after_ingest
from mastwatch.streaming.analytics import start_rollup_refresh
from mastwatch.streaming.runner import AVAILABLE_NOW
from tests.support import (
    assert_rows_equal,
    at,
    cell,
    make_event,
    populate_tables,
    make_df,
    make_measurement,
    message,
    pairs,
    rows,
    score,
    site,
)

TEN, ELEVEN = at(minutes=-30), at(minutes=30)


def test_rebuild_upserts_without_deleting_rows(warehouse):
    expired = {"cell_id": "gone", "hour_ts": TEN, "sample_count": 7}
    stale = {"cell_id": "C1", "hour_ts": TEN, "sample_count": 1}
    measurements = [make_measurement(at(i), latency_ms=10.0 * i) for i in (1, 2, 3, 4)]
    populate_tables(warehouse, cell_metrics=measurements, hourly_cells=[expired, stale])
    for _ in range(2):
        rollups.rebuild_hourly(warehouse)
        hourly = pairs(
            warehouse.read("hourly_cells"), "cell_id", "sample_count", "p95_latency_ms"
        )
        assert hourly == {"gone": (7, None), "C1": (4, 38.5)}


def test_late_score_refreshes_only_the_affected_hour_and_day(
    spark, warehouse, either_join
):
    measurements = [
        make_measurement(ts, cell_id=f"C{n}", site_id=f"S{n}")
        for n in (1, 2)
        for ts in (TEN, ELEVEN)
    ]
    populate_tables(
        warehouse,
        cells=[cell()],
        cell_metrics=measurements,
        anomaly_scores=[score(at(-1))],
    )
    late_scores = warehouse.read("anomaly_scores")
    rollups.refresh_hourly(warehouse, late_scores)
    rollups.refresh_daily(warehouse, make_df(spark, "cell_metrics", []), late_scores)
    hourly = pairs(
        warehouse.read("hourly_cells"), "cell_id", "hour_ts", "anomaly_count"
    )
    assert hourly == {"C1": (TEN, 1)}
    assert pairs(warehouse.read("daily_sites"), "site_id", "anomaly_count") == {"S1": 1}


def test_incremental_refresh_after_ingest_matches_full_rebuild(spark, warehouse):
    timestamps = [TEN, at(-1), ELEVEN, ELEVEN]
    populate_tables(
        warehouse,
        sites=[site()],
        cells=[cell()],
        cell_metrics=[make_measurement(TEN), make_measurement(at(hours=-3))],
        metric_messages=[
            message(i, make_event(ts, latency_ms=i), ELEVEN)
            for i, ts in enumerate(timestamps)
        ],
    )
    changes = refresh_rollups_after_ingest(spark, warehouse)
    assert pairs(changes, "hour_ts", "sample_count", "rows_added", "change") == {
        TEN: (2, 1, "updated"),
        ELEVEN: (1, 1, "inserted"),
    }
    assert refresh_rollups_after_ingest(spark, warehouse).isEmpty()
    refreshed = rows(warehouse.read("hourly_cells"))
    rollups.rebuild_hourly(warehouse)
    assert_rows_equal(warehouse.read("hourly_cells"), refreshed)
    ranking = pairs(worst_cell_hours(spark, warehouse), "place", "p95_latency_ms")
    assert ranking == {1: 25.3, 2: 24.0}


def test_new_anomalies_are_counted_without_reading_measurements(warehouse, monkeypatch):
    measurements = [make_measurement(TEN), make_measurement(ELEVEN)]
    populate_tables(
        warehouse,
        cells=[cell("C1")],
        cell_metrics=measurements,
        anomaly_scores=[score(TEN)],
    )
    start_rollup_refresh(warehouse, AVAILABLE_NOW).awaitTermination()
    future_ts = at(hours=30)
    populate_tables(
        warehouse,
        anomaly_scores=[
            score(TEN, model_version="v2"),
            score(ELEVEN),
            score(future_ts),
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(warehouse["cell_metrics"], "read", None)
        start_rollup_refresh(warehouse, AVAILABLE_NOW).awaitTermination()
    assert pairs(warehouse.read("hourly_cells"), "hour_ts", "anomaly_count") == {
        TEN: 2,
        ELEVEN: 1,
    }
    assert [row["anomaly_count"] for row in rows(warehouse.read("daily_sites"))] == [3]

    populate_tables(warehouse, cell_metrics=[make_measurement(future_ts)])
    start_rollup_refresh(warehouse, AVAILABLE_NOW).awaitTermination()
    hourly, daily = map(rows, warehouse.read_all("hourly_cells", "daily_sites"))
    rollups.rebuild_hourly(warehouse)
    rollups.rebuild_daily(warehouse)
    assert_rows_equal(hourly, warehouse.read("hourly_cells"))
    assert_rows_equal(daily, warehouse.read("daily_sites"))
