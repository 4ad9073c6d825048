"""Tests for alert polling, ticketing and external services. Services and responses are mocked."""

from __future__ import annotations

import io
import json
import urllib.request

import pytest

from mastwatch.jobs import alerting
from mastwatch.operators import tickets
from mastwatch.plans.alerting.alerts import (
    attach_alert_summaries,
    summarize_alerts_in_prose,
)
from mastwatch.plans.alerting.tickets import (
    deliver_tickets_to_helpdesk,
    link_tickets,
    open_missing_tickets,
)
from mastwatch.settings import AlertPolicy
from mastwatch.sources import endpoints
from tests.support import (
    NOW,
    make_alert,
    at,
    cell,
    populate_tables,
    make_df,
    make_measurement,
    pairs,
    rows,
    score,
    ticket,
)

EXPLANATION_FIELDS = {
    "possible_cause": "OUTAGE",
    "evidence": {"evidence": ["network_status=DOWN", "packet_loss=99.0%"]},
}


@pytest.fixture
def troubled(warehouse):
    """Populate the warehouse with anomalies at the lookback and cooldown boundaries."""
    anomalies = [
        ("C1", at(minutes=-45), "DOWN"),
        ("C1", at(1e-6, minutes=-45), "DOWN"),
        ("C1", at(minutes=-30), "DOWN"),
        ("C1", at(minutes=-1), "UP"),
        ("C1", at(minutes=2), "DOWN"),
        ("resting", at(minutes=-2), "DOWN"),
        ("unknown", at(minutes=-3), "DOWN"),
    ]
    populate_tables(
        warehouse,
        cells=[cell("C1"), cell("resting")],
        cell_metrics=[
            make_measurement(ts, cell_id=c, network_status=status)
            for c, ts, status in anomalies
        ],
        anomaly_scores=[
            *(score(ts, cell_id=c) for c, ts, _ in anomalies),
            score(at(minutes=-1), model_version="v2", anomaly_score=-0.3),
            score(
                at(minutes=-1), model_version="v3", anomaly_score=-0.9, is_anomaly=False
            ),
            score(at(minutes=-4)),
        ],
        alerts=[
            make_alert("A1", event_ts=at(minutes=-30), created_ts=at(minutes=-15)),
            make_alert(
                "A2",
                cell_id="resting",
                event_ts=at(hours=-50),
                created_ts=at(1, minutes=-15),
            ),
            make_alert("A3", cell_id=None, event_ts=at(minutes=-1)),
        ],
        tickets=[ticket("T1", None)],
    )
    return warehouse


ALERTS_BY_TIME = {
    at(minutes=2): ("CRITICAL", -0.1, "INC0000002"),
    at(minutes=-1): ("LOW", -0.3, None),
    at(1e-6, minutes=-45): ("CRITICAL", -0.1, "INC0000003"),
}


def poll(warehouse) -> dict:
    alerts_df = alerting.poll(warehouse, NOW, AlertPolicy())
    return pairs(alerts_df, "event_ts", "severity", "anomaly_score", "ticket_number")


def test_poll_is_idempotent(troubled, either_join):
    assert poll(troubled) == poll(troubled) == ALERTS_BY_TIME
    assert (troubled.read("alerts").count(), troubled.read("tickets").count()) == (6, 3)


@pytest.mark.parametrize("table, write", [("tickets", "append"), ("alerts", "upsert")])
def test_poll_recovers_after_interrupted_write(troubled, monkeypatch, table, write):
    def interrupt_write(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(troubled[table], write, interrupt_write)
        poll(troubled)
    assert poll(troubled) == ALERTS_BY_TIME
    assert (troubled.read("alerts").count(), troubled.read("tickets").count()) == (6, 3)


def test_ticket_payload_formatting(spark):
    extra_fields = {
        "site_id": "S1",
        "anomaly_score": -0.25,
        "recommended_action": "Go 100%s now.",
    }
    alerts = [
        make_alert("full", severity="CRITICAL", **EXPLANATION_FIELDS, **extra_fields),
        make_alert("bare", cell_id=None),
    ]
    payloads = tickets.build_payloads(make_df(spark, "alerts", alerts))
    assert pairs(
        payloads, "alert_id", "short_description", "urgency", "description"
    ) == {
        "full": (
            "OUTAGE on C1",
            "1",
            "Cell: C1\nSite: S1\nSeverity: CRITICAL\nCause: OUTAGE\nAnomaly score: -0.25\n\n"
            "Evidence:\n- network_status=DOWN\n- packet_loss=99.0%\n\n"
            "Recommended action:\nGo 100%s now.\n",
        ),
        "bare": (
            "Network anomaly on None",
            "2",
            "Cell: None\nSite: None\nSeverity: HIGH\nCause: None\nAnomaly score: None\n\n"
            "Evidence:\n\n\nRecommended action:\nNone\n",
        ),
    }


def test_ticket_numbers_are_not_truncated(spark):
    alerts_df = make_df(spark, "alerts", [make_alert("A1"), make_alert("A2")])
    tickets_df = tickets.build_local_tickets(
        alerts_df, 9_999_998, "created_ts", ["alert_id"]
    )
    assert pairs(tickets_df, "alert_id", "ticket_number") == {
        "A1": "INC9999999",
        "A2": "INC10000000",
    }


def test_ticket_backfill_and_link_repair_are_idempotent(spark, warehouse):
    populate_tables(
        warehouse,
        alerts=[
            make_alert("A1", ticket_sys_id="stale"),
            make_alert("A2"),
            make_alert("A3", severity="LOW"),
        ],
        tickets=[
            ticket("T0", "A2", created_ts=at(-1)),
            ticket("T2", "A2"),
            ticket("T1", "A2"),
        ],
    )
    tickets_df = open_missing_tickets(spark, warehouse)
    assert pairs(tickets_df, "alert_id", "ticket_number") == {"A1": "INC0000004"}
    repaired = pairs(
        link_tickets(spark, warehouse), "alert_id", "ticket_number", "previous_sys_id"
    )
    assert repaired == {"A1": ("INC0000004", "stale"), "A2": ("N-T1", None)}
    assert open_missing_tickets(spark, warehouse).isEmpty()
    assert link_tickets(spark, warehouse).isEmpty()
    linked = pairs(warehouse.read("alerts"), "alert_id", "ticket_number")
    assert linked == {"A1": "INC0000004", "A2": "N-T1", "A3": None}


def test_unconfirmed_helpdesk_delivery_falls_back_to_local_ticket(
    spark, warehouse, tmp_path
):
    call_log_path = str(tmp_path / "calls")

    def fake_helpdesk(alert_id: str, request: str) -> str:
        with open(call_log_path, "a") as log:
            log.write(f"{alert_id}\n")
        if alert_id == "timeout":
            raise TimeoutError
        ids = {"sys_id": "d-1", "number": "HD-1"}
        responses = {
            "garbled": "<html>",
            "partial": json.dumps({"result": {"sys_id": "d-2"}}),
        }
        return responses.get(
            alert_id, json.dumps({"result": {**json.loads(request), **ids}})
        )

    alert_ids = ["accepted", "garbled", "partial", "same id", "timeout"]
    populate_tables(
        warehouse,
        alerts=[make_alert(alert_id, **EXPLANATION_FIELDS) for alert_id in alert_ids],
    )
    tickets_df = deliver_tickets_to_helpdesk(spark, warehouse, desk=fake_helpdesk)
    expected = {
        alert_id: (f"INC000000{i + 1}", "mock") for i, alert_id in enumerate(alert_ids)
    }
    expected["accepted"] = ("HD-1", "helpdesk")
    assert pairs(tickets_df, "alert_id", "ticket_number", "sink") == expected
    assert (
        pairs(warehouse.read("alerts"), "alert_id", "ticket_number", "sink") == expected
    )
    assert {row["short_description"] for row in rows(tickets_df)} == {"OUTAGE on C1"}
    assert deliver_tickets_to_helpdesk(spark, warehouse, desk=fake_helpdesk).isEmpty()
    assert sorted((tmp_path / "calls").read_text().splitlines()) == alert_ids


def test_llm_failure_falls_back_to_rule_based_summary(spark, warehouse):
    def fake_llm(alert_id: str, request: str) -> str:
        if alert_id == "bare":
            raise ConnectionError
        facts = json.loads(json.loads(request)["messages"][1]["content"])
        text = (
            ""
            if alert_id == "blank"
            else f" {facts['cause']}: {facts['evidence'][0]}.\n"
        )
        return json.dumps({"choices": [{"message": {"content": text}}]})

    alerts = [
        make_alert("good", **EXPLANATION_FIELDS),
        make_alert("blank", **EXPLANATION_FIELDS),
        make_alert("bare", cell_id=None),
    ]
    populate_tables(warehouse, alerts=alerts)
    expected = {
        "good": ("OUTAGE: network_status=DOWN.", "rules+llm"),
        "blank": (
            "A high alert on cell C1 points to outage. "
            "The evidence is network_status=DOWN, packet_loss=99.0%.",
            "rules",
        ),
        "bare": (
            "A high alert on an unnamed cell has no known cause. No evidence was recorded.",
            "rules",
        ),
    }
    for service in (fake_llm, None):
        summaries = summarize_alerts_in_prose(
            spark, warehouse, writer=service, model="any"
        )
        assert pairs(summaries, "alert_id", "summary", "source") == expected


def test_remaining_requests_succeed_after_service_recovers(spark):
    calls = []

    def flaky_service(request_id: str, request: str) -> str:
        calls.append(request_id)
        if len(calls) <= 40:
            raise ConnectionError
        return "fine"

    requests = spark.range(100).selectExpr(
        "string(id) AS request_id", "'{}' AS request"
    )
    responses = [
        row["reply"] for row in rows(endpoints.call_service(requests, flaky_service, 1))
    ]
    assert responses == [None] * 40 + ["fine"] * 60


def test_attaches_summary_only_if_first_response_is_valid_and_within_timeout(
    spark, warehouse
):
    def make_response(alert_id: str, content, **overrides) -> dict:
        body = json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        defaults = {
            "reply_id": 5,
            "http_status": 299,
            "elapsed_ms": 12_000,
            "body": body,
        }
        return {"alert_id": alert_id, **defaults, **overrides}

    responses = [
        make_response("padded", "\u3000\n a  b\u00a0"),
        make_response("empty", " "),
        make_response("slow", "x", elapsed_ms=12_001),
        make_response("number", 7),
        make_response("garbled", "x", body=b"\xff"),
        make_response("second", "x"),
        make_response("second", "x", reply_id=4, http_status=300),
        make_response("bare", "x"),
    ]
    unsummarized_ids = ["slow", "number", "garbled", "second", "unanswered"]
    evidence_fields = {"evidence": {"evidence": ["a"], "source": "rules"}}
    alerts = [
        make_alert(alert_id, **evidence_fields)
        for alert_id in ["padded", "empty", *unsummarized_ids]
    ]
    populate_tables(
        warehouse, alerts=[*alerts, make_alert("bare")], model_replies=responses
    )

    def attach_and_collect(**options) -> dict:
        result = attach_alert_summaries(spark, warehouse, **options)
        return pairs(result, "alert_id", "evidence_lines", "source", "llm_summary")

    assert attach_and_collect(model="off")["padded"] == (["a"], "rules", None)
    expected = dict.fromkeys(unsummarized_ids, (["a"], "rules", None)) | {
        "bare": (None, None, None)
    }
    expected |= {
        "padded": (["a"], "rules+llm", "a  b"),
        "empty": (["a"], "rules+llm", ""),
    }
    assert attach_and_collect() == attach_and_collect() == expected


def test_http_requests_include_idempotency_key_and_authorization_headers(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO("réponse".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    service = endpoints.HttpService("https://desk.invalid/tickets", "Bearer made-up")
    assert service("A1", '{"a": 1}') == "réponse"
    (request,) = sent_requests
    assert (request.get_method(), request.data) == ("POST", b'{"a": 1}')
    assert request.get_header("Idempotency-key") == "A1"
    assert request.get_header("Authorization") == "Bearer made-up"
