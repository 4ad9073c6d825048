"""Property checks for the anomaly detector and the end-to-end pipeline on full tables."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from mastwatch.plans import defaults, end_to_end
from mastwatch.plans.detection import models
from mastwatch.sources.replay import ReplayPace
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming.services import LiveServices
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    run_sql_definition,
    query,
    rows,
)

KEY = ["cell_id", "event_ts"]


def key_of(row: dict) -> tuple:
    return row["cell_id"], row["event_ts"]


def register_warehouse_tables(duck, warehouse: Warehouse, *names: str) -> None:
    """Register the current contents of these tables as DuckDB views for the SQL definitions."""
    for name in names:
        duck.register(f"written_{name}", warehouse.read(name).toArrow())
        columns = ", ".join(warehouse[name].spec.required)
        duck.execute(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM written_{name}"
        )


def assert_tickets_are_complete(warehouse: Warehouse, last_ticket_number: int) -> None:
    new_alerts = warehouse.read("alerts").join(
        warehouse["alerts"].added(), "alert_id", "left_semi"
    )
    severe_alerts = new_alerts.filter("severity IN ('HIGH', 'CRITICAL')")
    new_tickets = (
        warehouse["tickets"].added().select("alert_id", "ticket_number", "sys_id")
    )
    assert_rows_equal(
        severe_alerts.selectExpr(
            "alert_id", "ticket_number", "ticket_sys_id AS sys_id"
        ),
        new_tickets,
    )
    numbers = sorted(int(row["ticket_number"][3:]) for row in rows(new_tickets))
    assert numbers and numbers == list(
        range(last_ticket_number + 1, last_ticket_number + len(numbers) + 1)
    )


def make_live_services(message_stream, warehouse: Warehouse) -> LiveServices:
    intervals = end_to_end.REPLAY_TRIGGER_INTERVALS
    return LiveServices(
        message_stream, warehouse, defaults.AS_OF, defaults.MODEL, intervals, clock=None
    )


@pytest.fixture(scope="module")
def trained(spark, tables):
    warehouse = Warehouse(spark, source=tables)
    return warehouse, rows(models.train_anomaly_model(spark, warehouse))


@pytest.fixture(scope="module")
def labelled(duck) -> dict:
    return {
        key_of(row): row for row in run_sql_definition(duck, "labelled_measurements")
    }


def test_two_percent_of_the_training_rows_are_anomalous(trained, labelled):
    _, scored = trained
    normal_keys = [key for key, row in labelled.items() if not row["in_incident"]]
    assert sorted(map(key_of, scored)) == sorted(normal_keys)
    raw, shifted = np.array(
        [[row["raw_score"], row["anomaly_score"]] for row in scored]
    ).T
    assert raw - shifted == pytest.approx(np.percentile(raw, 2), abs=1e-6)
    assert (shifted < 0).mean() == pytest.approx(0.02, abs=1e-4)


@pytest.mark.parametrize(
    "scoring", [models.score_measurements, models.stream_score_measurements]
)
def test_scoring_detects_incidents(spark, trained, labelled, scoring):
    scores = rows(scoring(spark, trained[0]))
    assert sorted(map(key_of, scores)) == sorted(labelled)
    flags_by_label = {True: [], False: []}
    for row in scores:
        measurement = labelled[key_of(row)]
        is_down = measurement["network_status"] == "DOWN"
        is_stalled = (
            measurement["throughput_mbps"] < 1 or measurement["packet_loss_pct"] > 50
        )
        assert row["forced"] == (is_down or is_stalled)
        assert row["is_anomaly"] == (row["anomaly_score"] < 0)
        assert not row["forced"] or row["anomaly_score"] <= -0.25
        flags_by_label[measurement["in_incident"]].append(row["is_anomaly"])
    assert (
        np.mean(flags_by_label[True]) >= 0.7 and np.mean(flags_by_label[False]) <= 0.04
    )


def test_scores_are_independent_of_batch_boundaries(spark, small_tables):
    single_batch, multi_batch = (
        models.stream_score_measurements(
            spark, small_tables, pace=ReplayPace(min_batches=batches)
        )
        for batches in (1, 4)
    )
    assert_rows_equal(multi_batch, single_batch)


def test_model_round_trip_preserves_scores(spark, small_tables):
    duck = connect_duckdb(small_tables)
    trees = rows(models.save_and_load_model(spark, small_tables))
    row_counts = len(run_sql_definition(duck, "training_rows")), len(
        run_sql_definition(duck, "cell_baselines")
    )
    assert sorted(tree["tree_id"] for tree in trees) == list(range(200))
    for tree in trees:
        assert (tree["train_rows"], tree["baseline_cells"]) == row_counts
        assert tree["changed_scores"] == 0 and -1 < tree["score_offset"] < 0


def test_retraining_stores_and_evaluates_both_models(spark, tables, labelled, tmp_path):
    comparison = rows(models.retrain_and_compare(spark, tables, str(tmp_path)))
    report = {row["model_name"]: row for row in comparison}
    normal_timestamps = [
        row["event_ts"] for row in labelled.values() if not row["in_incident"]
    ]
    assert report["full"]["train_rows"] == len(normal_timestamps)
    assert report["early"]["train_rows"] == sum(
        ts < defaults.EARLY_TRAINING_END for ts in normal_timestamps
    )
    for row in report.values():
        assert (
            row["samples"]
            == len(labelled)
            == row["incident_rows"] + len(normal_timestamps)
        )
        assert row["recall"] >= 0.7
    assert report["full"]["false_positive_rate"] <= 0.04
    files = Path(tmp_path, "reports", "evaluation").glob("*/part-*")
    saved_rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(row["f1"] for row in saved_rows) == sorted(
        row["f1"] for row in report.values()
    )


def test_early_model_is_skipped_without_enough_history(spark, small_tables):
    report = models.retrain_and_compare(spark, small_tables, early_end=at(hours=-100))
    assert [row["model_name"] for row in rows(report)] == ["full"]


def test_pipeline_matches_stage_definitions_and_is_idempotent(spark, tables):
    warehouse = Warehouse(spark, source=tables)
    duck = connect_duckdb(tables)
    expected_keys = [
        {name: row[name] for name in KEY}
        for row in run_sql_definition(duck, "new_measurements")
    ]
    tickets_before = warehouse.read("tickets").count()
    first_run = rows(end_to_end.messages_to_tickets(spark, warehouse))
    second_run = end_to_end.messages_to_tickets(spark, warehouse)
    assert_rows_equal(second_run, first_run)
    assert_rows_equal(second_run.select(*KEY), expected_keys)
    for row in first_run:
        should_alert = row["is_anomaly"] and row["event_ts"] > at(minutes=-45, hours=4)
        assert (row["severity"] is not None) == should_alert
    assert_tickets_are_complete(warehouse, tickets_before)
    register_warehouse_tables(duck, warehouse, "cell_metrics", "anomaly_scores")
    assert_rows_equal(
        warehouse.read("hourly_cells"), run_sql_definition(duck, "rollup_hourly_cells")
    )
    assert_rows_equal(
        warehouse.read("daily_sites"), run_sql_definition(duck, "rollup_daily_sites")
    )


def test_new_network_ingests_before_a_model_is_available(warehouse):
    with make_live_services(
        warehouse["metric_messages"].stream(), warehouse
    ) as services:
        assert services.start() == ["scoring", "alerting"]
        assert [query.isActive for query in services.queries.values()] == [True, True]


def test_live_services_catch_up_after_scoring_is_stopped(spark, small_tables):
    warehouse = Warehouse(spark, source=small_tables)
    duck = connect_duckdb(small_tables)
    expected_count = warehouse.read("cell_metrics").count() + len(
        run_sql_definition(duck, "new_measurements")
    )
    tickets_before = warehouse.read("tickets").count()
    replay = warehouse.replay("metric_messages", "ingestion")
    with make_live_services(replay.stream(), warehouse) as services:
        assert services.start() == []
        replay.release_next()
        services.queries["ingestion"].processAllAvailable()
        services.stop("scoring")
        replay.release_next()
        services.drain()
    summary = rows(end_to_end.run_live_services(spark, warehouse))
    assert sum(row["measurements"] for row in summary) == expected_count
    assert sum(row["scored"] for row in summary) == expected_count
    assert warehouse["anomaly_scores"].added().count() == expected_count
    assert_tickets_are_complete(warehouse, tickets_before)
    register_warehouse_tables(
        duck, warehouse, "cell_metrics", "anomaly_scores", "alerts"
    )
    assert_rows_equal(
        warehouse.read("hourly_cells"), run_sql_definition(duck, "rollup_hourly_cells")
    )
    assert_rows_equal(
        warehouse.read("daily_sites"), run_sql_definition(duck, "rollup_daily_sites")
    )
    duplicates_sql = "SELECT cell_id FROM alerts GROUP BY cell_id, event_ts HAVING count(cell_id) > 1"
    assert not query(duck, duplicates_sql)
    assert (
        min(row["created_ts"] for row in rows(warehouse["alerts"].added()))
        >= defaults.AS_OF
    )
