"""Test entry points that return JSON, free text or runtime metrics, using full tables."""

from __future__ import annotations

import json
from datetime import datetime

from mastwatch.functions.events import FIELDS
from mastwatch.operators import validation
from mastwatch.plans import definitions
from mastwatch.plans.alerting import alerts, tickets
from mastwatch.plans.analytics.listings import cell_analysis
from mastwatch.plans.defaults import INGESTION_VIEW
from mastwatch.plans.ingestion import messages, quality
from mastwatch.schemas import MEASUREMENT, MESSAGE_POSITION
from mastwatch.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    run_sql_definition,
    query,
    rows,
)

RUNTIME_METRICS = ("db_error", "processing_latency_ms")


def test_quarantine_is_idempotent_and_preserves_payloads(spark, duck, tables, tmp_path):
    for _ in range(2):
        quarantined = messages.quarantine_messages(spark, tables, str(tmp_path))
    assert_rows_equal(
        quarantined.drop("payload"), run_sql_definition(duck, "rejected_messages")
    )
    for row in rows(quarantined):
        if row["error_reason"] in ("invalid json", "payload is not an object"):
            assert row["payload"] is None
        elif not row["error_reason"].startswith("unknown"):
            assert json.loads(row["payload"]) == json.loads(row["raw_value"])


def test_dead_letter_recovery_matches_ingestion_with_updated_topology(spark, tables):
    duck = connect_duckdb(tables)
    for name in ("sites", "cells"):
        duck.execute(
            f"CREATE TABLE new_{name} AS {definitions.sql_for(f'loaded_{name}')}"
        )
    for name in ("sites", "cells"):
        duck.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")
    duck.execute(f"""
        CREATE OR REPLACE VIEW metric_messages AS
        SELECT
            0 AS msg_partition,
            dense_rank() OVER (ORDER BY d.ingest_ts, d.msg_partition, d.msg_offset) AS msg_offset,
            TIMESTAMPTZ '2025-06-03 22:30:00+00' AS ingest_ts,
            encode(try(json_extract(decode(d.msg_value), '$.payload'))::VARCHAR) AS msg_value,
            d.msg_partition AS letter_partition,
            d.msg_offset AS letter_offset
        FROM dead_letters d
        SEMI JOIN ({definitions.sql_for("replayable_letters")}) USING (msg_partition, msg_offset)
    """)
    expected_sql = f"""
        SELECT DISTINCT n.* REPLACE (letter_partition AS msg_partition, letter_offset AS msg_offset)
        FROM ({definitions.sql_for("new_measurements")}) n JOIN metric_messages USING (msg_offset)
    """
    warehouse = Warehouse(spark, source=tables)
    assert_rows_equal(
        messages.recover_dead_letters(spark, warehouse), query(duck, expected_sql)
    )
    assert messages.recover_dead_letters(spark, warehouse).isEmpty()
    assert warehouse.read("quarantine").count() == len(
        run_sql_definition(duck, "rejected_messages")
    )
    assert warehouse["dead_letters"].added().isEmpty()


def test_backfill_is_idempotent(spark, small_tables, tmp_path):
    first, second = (
        messages.ingest_backfill(spark, small_tables, str(tmp_path))
        .selectExpr("sum(rows_added) AS added", "sum(rows_after) AS stored")
        .first()
        for _ in range(2)
    )
    assert first.added > 0 and (second.added, second.stored) == (0, first.stored)


def test_audit_log_round_trips_to_original_events(spark, duck, tables):
    audit = messages.append_raw_audit(spark, tables)
    assert_rows_equal(
        audit.drop("payload"), run_sql_definition(duck, "audited_messages")
    )
    columns = [*MESSAGE_POSITION, *MEASUREMENT]
    reparsed = validation.parse(
        audit.select(*MESSAGE_POSITION, "payload"), value="payload"
    )
    validation_sql = definitions.sql_for("judged_log")
    originals = query(
        duck, f"SELECT {', '.join(columns)} FROM ({validation_sql}) WHERE stage IS NULL"
    )
    assert_rows_equal(reparsed.select(*columns), originals)


def test_encoded_messages_match_measurements(spark, duck, tables):
    encoded = messages.encode_messages(spark, tables)
    expected = query(duck, f"SELECT {', '.join(MEASUREMENT)} FROM cell_metrics")
    assert_rows_equal(encoded.select(*MEASUREMENT), expected)
    for row in rows(encoded):
        payload = json.loads(row["msg_value"])
        payload["timestamp"] = datetime.fromisoformat(payload["timestamp"])
        assert list(payload.items()) == [
            (field.member, row[field.column]) for field in FIELDS
        ]
        assert row["msg_key"] == row["cell_id"]


def test_alert_json_export_is_lossless(spark, duck, tables):
    alerts_by_id = {row["alert_id"]: row for row in query(duck, "FROM alerts")}
    exported = rows(alerts.export_alerts_json(spark, tables))
    assert len(exported) == len(alerts_by_id)
    for row in exported:
        record = json.loads(row["record"])
        source = alerts_by_id[row["alert_id"]]
        for name in ("event_ts", "created_ts"):
            record[name] = datetime.fromisoformat(record[name])
            assert row[name] == source[name]
        assert record == source and row["member_count"] == 15
        assert row["latency_ms"] == (source["metrics"] or {}).get("latency_ms")
        assert row["evidence_lines"] == (source["evidence"] or {}).get("evidence")


def test_snapshot_panels(spark, duck, tables):
    expected = sorted(
        run_sql_definition(duck, "snapshot_figures"), key=lambda row: row["snapshot_ts"]
    )
    latest = quality.latest_quality_snapshots(spark, tables)
    expected_latest = [{"place": rank, **expected[-rank]} for rank in range(1, 6)]
    assert_rows_equal(latest.drop(*RUNTIME_METRICS), expected_latest)
    assert all(row[name] >= 0 for row in rows(latest) for name in RUNTIME_METRICS)
    series = quality.quality_series(spark, tables).drop(*RUNTIME_METRICS)
    start = INGESTION_VIEW.start
    end = INGESTION_VIEW.end
    in_range = [row for row in expected if start <= row["snapshot_ts"] <= end]
    assert_rows_equal(
        series, [{name: row[name] for name in series.columns} for row in in_range]
    )
    assert [row["snapshot_ts"] for row in rows(series)] == [
        row["snapshot_ts"] for row in in_range
    ]


def test_every_diagnosed_anomaly_is_explained(spark, duck, tables):
    explained = alerts.explain_anomalies(spark, tables)
    select_list = "cell_id, event_ts, possible_cause"
    diagnosed = query(
        duck, f"SELECT {select_list} FROM ({definitions.sql_for('diagnose_causes')})"
    )
    assert_rows_equal(explained.select(*select_list.split(", ")), diagnosed)
    assert dict(
        explained.selectExpr("possible_cause", "size(evidence)").distinct().collect()
    ) == {
        "OUTAGE": 3,
        "HARDWARE": 4,
        "INTERFERENCE": 3,
        "CONGESTION": 4,
        "MULTIVARIATE_ANOMALY": 5,
    }


def test_ticket_payloads_include_all_evidence(spark, duck, tables):
    expected = [
        {
            "alert_id": row["alert_id"],
            "short_description": row["short_description"],
            "evidence_text": "\n".join(f"- {line}" for line in lines or []),
        }
        for row in run_sql_definition(duck, "unticketed_alerts")
        for lines in [(row["evidence"] or {}).get("evidence")]
    ]
    assert_rows_equal(
        tickets.build_ticket_payloads(spark, tables).select(*expected[0]), expected
    )


def test_ticket_delivery_uses_recorded_helpdesk_responses(spark, duck, tables):
    delivered = rows(tickets.deliver_tickets_to_helpdesk(spark, tables))
    pending_alert_ids = [
        row["alert_id"] for row in run_sql_definition(duck, "open_missing_tickets")
    ]
    assert sorted(row["alert_id"] for row in delivered) == sorted(pending_alert_ids)
    assert {row["sink"] for row in delivered} == {"helpdesk", "mock"}


def test_falls_back_to_local_results_without_external_services(
    spark, duck, tables, tmp_path
):
    for name in ("alerts.parquet", "tickets.parquet"):
        (tmp_path / name).symlink_to(f"{tables}/{name}")
    source_dir = str(tmp_path)
    delivered = tickets.deliver_tickets_to_helpdesk(spark, source_dir)
    assert_rows_equal(delivered, run_sql_definition(duck, "open_missing_tickets"))
    summaries = alerts.summarize_alerts_in_prose(spark, source_dir).filter(
        "summary LIKE 'A %. %.'"
    )
    expected = query(duck, "SELECT alert_id, 'rules' AS source FROM alerts")
    assert_rows_equal(summaries.select("alert_id", "source"), expected)


def test_cell_analysis_combines_individual_listings(spark, duck, tables):
    analysis = cell_analysis(spark, tables).cache()
    assert_rows_equal(
        analysis.select("current_metrics.*"),
        run_sql_definition(duck, "latest_cell_metrics"),
    )
    history = analysis.selectExpr("cell_id", "posexplode(recent_history)")
    numbered = history.selectExpr("cell_id", "pos + 1 AS place", "col.*")
    assert_rows_equal(numbered, run_sql_definition(duck, "cell_history"))
    cell_ids = {row["cell_id"] for row in rows(analysis.select("cell_id"))}
    definitions_by_column = {
        "latest_score": "latest_cell_scores",
        "latest_alert": "latest_cell_alerts",
    }
    for column, name in definitions_by_column.items():
        actual = analysis.filter(f"{column} IS NOT NULL").select(
            "cell_id", f"{column}.*"
        )
        assert_rows_equal(
            actual,
            [
                row
                for row in run_sql_definition(duck, name)
                if row["cell_id"] in cell_ids
            ],
        )
    assert analysis.filter("size(explanation.evidence) >= 3").count() == len(cell_ids)
    analysis.unpersist()
    assert (
        cell_analysis(spark, tables, cell_ids=[min(cell_ids), "unknown"]).count() == 1
    )
