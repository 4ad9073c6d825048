"""Test dashboard KPI edge cases and physical query plans."""

from __future__ import annotations

from dataclasses import replace

import pytest

from mastwatch.operators import kpis, listings, rollups
from mastwatch.plans.catalog import entry_points
from mastwatch.settings import DashboardView
from tests.support import (
    NOW,
    make_alert,
    at,
    cell,
    make_df,
    make_incident,
    make_measurement,
    pairs,
    score,
    setting,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_empty_network_has_zero_counts_and_null_averages(spark):
    table_names = ("cell_metrics", "anomaly_scores", "incidents")
    tables = {name: make_df(spark, name, []) for name in table_names}
    tiles = kpis.dashboard_tiles(*tables.values(), DashboardView(at(-60), NOW))
    assert [tuple(row) for row in tiles.collect()] == [(0, None, 0, None, None, 0)]
    alerts = make_df(
        spark,
        "alerts",
        [make_alert("A1"), make_alert("A2", created_ts=at(minutes=-15))],
    )
    health = kpis.network_health(tables["cell_metrics"], alerts, NOW)
    assert [tuple(row) for row in health.collect()] == [(0, None, None, None, None, 1)]


def test_each_tile_applies_its_own_filters(spark):
    measurements = [
        make_measurement(latency_ms=10.0),
        make_measurement(cell_id="C2", network_status="DOWN"),
        make_measurement(cell_id="C3", site_id="S2"),
        make_measurement(cell_id="C4", region="South"),
    ]
    tables = (
        make_df(spark, "cell_metrics", measurements),
        make_df(
            spark,
            "anomaly_scores",
            [score(cell_id=row["cell_id"]) for row in measurements],
        ),
        make_df(spark, "incidents", [make_incident("I1", NOW, NOW, cell_id="C4")]),
    )
    view = DashboardView(NOW, NOW, regions=["North"], site_ids=["S1"], cell_ids=["C1"])
    assert tuple(kpis.dashboard_tiles(*tables, view).first()) == (
        2,
        100.0,
        1,
        10.0,
        150.5,
        3,
    )
    assert (
        kpis.dashboard_tiles(*tables, replace(view, regions=[])).first().active_cells
        == 0
    )


def test_user_buckets_include_lower_bound(spark):
    user_counts = [-1, 0, 149, 150, 449, 450, 1050, 1199, 1200, 2**31 - 1]
    metrics = make_df(
        spark,
        "cell_metrics",
        [make_measurement(active_users=count) for count in user_counts],
    )
    bucket_counts = pairs(
        kpis.latency_by_user_bucket(metrics), "user_bucket", "samples"
    )
    assert bucket_counts == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1, 8: 2, 9: 2}


def test_recent_metrics_limit_is_capped(spark):
    metrics = make_df(
        spark, "cell_metrics", [make_measurement(at(i)) for i in range(300)]
    )
    assert listings.recent_metrics(metrics, limit=1_000).count() == 200


def test_daily_anomalies_use_topology_site_and_require_matching_metrics(spark):
    measurements = [
        make_measurement(site_id=s, network_status="DOWN") for s in ("S1", "reported")
    ]
    site_anomalies = rollups.anomalies_by_site(
        make_df(
            spark,
            "anomaly_scores",
            [
                score(),
                score(model_version="v2"),
                score(at(hours=2)),
                score(cell_id="unknown"),
            ],
        ),
        make_df(spark, "cells", [cell()]),
    )
    daily = rollups.daily_sites(
        make_df(spark, "cell_metrics", measurements), site_anomalies
    )
    assert pairs(daily, "site_id", "anomaly_count", "outage_minutes") == {
        "S1": (2, 10 / 60),
        "reported": (0, 10 / 60),
    }


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        slice_plan = get_executed_plan(entry_points()["slice_metrics"](spark, tables))
        ranking_plan = get_executed_plan(
            entry_points()["top_loss_sites"](spark, tables)
        )
    for pushed_filter in (
        "GreaterThanOrEqual(event_ts",
        "In(region",
        "EqualTo(technology,5G)",
    ):
        assert pushed_filter in slice_plan
    assert (
        "GreaterThan(event_ts" in ranking_plan
        and "TakeOrderedAndProject" in ranking_plan
    )
    assert "latency_ms" not in ranking_plan


@pytest.mark.parametrize(
    "name",
    [
        "validate_messages",
        "dashboard_tiles",
        "training_rows",
        "label_scores",
        "incident_detection_report",
        "alert_candidates",
        "active_incident_board",
        "cell_analysis",
    ],
)
def test_plans_avoid_forced_broadcasts_cartesian_joins_and_python_udfs(
    spark, tables, name
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        plan = get_executed_plan(entry_points()[name](spark, tables))
    for operator in ("Broadcast", "Cartesian", "BatchEvalPython"):
        assert operator not in plan
