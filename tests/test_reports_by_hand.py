"""Tests comparing reports with hand-computed results for a small network."""

from __future__ import annotations

from datetime import date

import pytest

from mastwatch.plans.catalog import entry_points
from mastwatch.sources.warehouse import Warehouse
from tests.support import (
    make_alert,
    at,
    cell,
    populate_tables,
    make_incident,
    make_measurement,
    message,
    rows,
    score,
    site,
    started_ahead,
    ticket,
)

OLD, NEW = "legacy_v1", "legacy_v2"
EDGE = at(hours=-12)
SIX = at(hours=-6)
AHEAD = at(1.5)

# Two overlapping incidents cover C1 from six hours ago until now. The old model version scored C1
# at EDGE (false positive), SIX (true positive), now (false negative) and AHEAD, and flagged a cell
# that does not exist.
INPUT_TABLES = {
    "sites": [site()],
    "cells": [cell("C1"), cell("C2"), cell("silent")],
    "cell_metrics": [
        make_measurement(EDGE, latency_ms=10.0, throughput_mbps=1.0),
        make_measurement(SIX, latency_ms=90.0, throughput_mbps=2.0, region="north"),
        make_measurement(
            at(), latency_ms=20.0, throughput_mbps=2.0, network_status="DOWN"
        ),
        make_measurement(AHEAD, latency_ms=40.0, throughput_mbps=0.0),
        make_measurement(at(), cell_id="C2", latency_ms=30.004, technology="4G"),
    ],
    "incidents": [
        make_incident("I1", SIX, at()),
        make_incident("I2", SIX, SIX),
        make_incident("I3", at(-90), None, cell_id="silent"),
        make_incident("I4", at(1), None, cell_id="C2"),
    ],
    "anomaly_scores": [
        score(EDGE, model_version=OLD, anomaly_score=-0.05),
        score(SIX, model_version=OLD, anomaly_score=-0.5),
        score(at(), model_version=OLD, anomaly_score=0.0, is_anomaly=False),
        score(AHEAD, model_version=OLD, anomaly_score=0.25, is_anomaly=False),
        score(
            at(-1e-6, hours=-12), model_version=OLD, anomaly_score=0.1, cell_id="ghost"
        ),
        score(EDGE, model_version=NEW, anomaly_score=0.45, is_anomaly=False),
        score(AHEAD, model_version=NEW, anomaly_score=0.25, is_anomaly=False),
    ],
    "alerts": [
        make_alert("A2", event_ts=SIX),
        make_alert("A10", event_ts=EDGE, severity="LOW"),
        make_alert("A1", cell_id=None, created_ts=at(-1)),
    ],
    "tickets": [
        ticket("T2", "A2"),
        ticket("T1", "A2"),
        ticket("T3", None, created_ts=at(1)),
    ],
}

CONFUSION_MATRIX_COLUMNS = (
    "true_positives, false_positives, true_negatives, false_negatives"
)

# Report name -> (columns to select, optionally followed by " | <filter>"; expected rows).
EXPECTED_REPORTS = {
    "evaluate_detections": (
        f"model_version, samples, {CONFUSION_MATRIX_COLUMNS}, precision, recall, f1, false_positive_rate",
        [
            (OLD, 5, 1, 2, 1, 1, 0.3333, 0.5, 0.4, 0.6667),
            (NEW, 2, 0, 0, 2, 0, 0, 0, 0, 0),
        ],
    ),
    "score_threshold_sweep": (
        f"step, {CONFUSION_MATRIX_COLUMNS}, precision | model_version = '{OLD}' AND step IN (-5, -4, 0, 1, 10)",
        [
            (-5, 1, 0, 3, 1, 1),
            (-4, 1, 1, 2, 1, 0.5),
            (0, 1, 1, 2, 1, 0.5),
            (1, 2, 1, 2, 0, 2 / 3),
            (10, 2, 1, 2, 0, 2 / 3),
        ],
    ),
    "false_positives_by_hour": (
        "*",
        [
            (OLD, 10, 2, 2, 1),
            (OLD, 22, 1, 0, 0),
            (NEW, 10, 1, 0, 0),
            (NEW, 22, 1, 0, 0),
        ],
    ),
    "compare_model_versions": ("*", [("C1", 2, 0, 1, 0, 1, 0.25)]),
    "alert_ticket_funnel": ("*", [("S1", date(2025, 6, 3), 5, 4, 2, 2, 1, 1)]),
    "active_incident_board": (
        "incident_id, open_minutes, region, last_event_ts, network_status",
        [("I1", 360, "North", at(), "DOWN"), ("I3", 1.5, "North", None, None)],
    ),
    "data_freshness": (
        "scope_id, freshness_seconds",
        [("C1", -1.5), ("C2", 0), ("all", -1.5), ("silent", None)],
    ),
    "global_baseline": (
        "scope, samples, mean_value, std_value | metric = 'active_users'",
        [("all", 5, 120, 1), ("training", 3, 120, 1)],
    ),
    "unscored_backlog": (
        "cell_id, event_ts, batch_no, prev_latency",
        [("C2", at(), 1, None)],
    ),
    "minute_series": (
        "minute_ts, avg_throughput_mbps",
        [(EDGE, 1), (SIX, 2), (at(), 76.25)],
    ),
    "anomalies_per_minute": ("*", [(EDGE, 1), (SIX, 1)]),
    "anomalies_by_region": ("*", [("North", 1, 1), ("north", 1, 2)]),
    "top_latency_cells": (
        "place, cell_id, avg_latency_ms",
        [(1, "C1", 30), (2, "C2", 30)],
    ),
    "throughput_by_technology": ("*", [("4G", 150.5), ("5G", 1.3)]),
    "repeat_incidents": (
        "place, cell_id, incident_count",
        [(1, "C1", 2), (2, "C2", 1), (3, "silent", 1)],
    ),
    "recent_alerts": ("place, alert_id", [(1, "A10"), (2, "A2"), (3, "A1")]),
    "recent_tickets": ("place, sys_id", [(1, "T3"), (2, "T1"), (3, "T2")]),
    "recent_anomalies": ("place, anomaly_score", [(1, -0.5), (2, -0.05), (3, 0.1)]),
}


@pytest.fixture(scope="module")
def reports(request, spark):
    warehouse = Warehouse(spark)
    populate_tables(warehouse, **INPUT_TABLES)

    def run_report(name: str) -> list[tuple]:
        columns, _, condition = EXPECTED_REPORTS[name][0].partition(" | ")
        report = entry_points()[name](spark, warehouse).filter(condition or "true")
        return sorted(
            tuple(row.values()) for row in rows(report.select(*columns.split(", ")))
        )

    with started_ahead(request, run_report) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(reports, name):
    assert reports[name].result() == EXPECTED_REPORTS[name][1]


def test_recent_invalid_messages_supports_large_limits(spark, warehouse):
    populate_tables(warehouse, metric_messages=[message(n, None) for n in range(260)])
    assert (
        entry_points()["recent_invalid_messages"](spark, warehouse, limit=250).count()
        == 250
    )
