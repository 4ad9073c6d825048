"""Build help desk tickets for severe alerts, assign ticket numbers and link them to alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from mastwatch.functions import documents, rules
from mastwatch.functions.text import quoted
from mastwatch.operators.ranking import earliest_per_key, number_rows
from mastwatch.schemas import TICKET_LINK

LOCAL_SINK = "mock"
HELPDESK_SINK = "helpdesk"

# Ticket description template and the alert fields that fill its placeholders, in order.
_DESCRIPTION_TEMPLATE = """\
Cell: %s
Site: %s
Severity: %s
Cause: %s
Anomaly score: %s

Evidence:
%s

Recommended action:
%s
"""
_EVIDENCE_TEXT = r"concat_ws('\n', transform(evidence.evidence, item -> '- ' || coalesce(item, 'None')))"
_DESCRIPTION_FIELDS = (
    "cell_id",
    "site_id",
    "severity",
    "possible_cause",
    "string(anomaly_score)",
    _EVIDENCE_TEXT,
    "recommended_action",
)
_DESCRIPTION_ARGS = ", ".join(
    f"coalesce({expr}, 'None')" for expr in _DESCRIPTION_FIELDS
)
_PRIORITY = "IF(severity = 'CRITICAL', '1', '2')"

# SQL expression for each field of the ticket creation request.
_PAYLOAD = {
    "short_description": (
        "coalesce(possible_cause, 'Network anomaly') || ' on ' || coalesce(cell_id, 'None')"
    ),
    "description": f"format_string({quoted(_DESCRIPTION_TEMPLATE)}, {_DESCRIPTION_ARGS})",
    "urgency": _PRIORITY,
    "impact": _PRIORITY,
    "category": "'Network'",
    "subcategory": "'Telecom cell'",
    "caller_id": "'mastwatch'",
}


def find_unticketed_alerts(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return severe alerts that no ticket references, ignoring the alerts' own link columns."""
    ticketed_ids = tickets.filter("alert_id IS NOT NULL").select("alert_id").distinct()
    return alerts.filter(rules.NEEDS_TICKET).join(ticketed_ids, "alert_id", "left_anti")


def build_payloads(alerts: DataFrame) -> DataFrame:
    """Return each alert's ticket payload fields as columns, plus a separate ``evidence_text``."""
    field_exprs = [f"{expr} AS {name}" for name, expr in _PAYLOAD.items()]
    text_exprs = field_exprs[:2]
    code_exprs = field_exprs[2:]
    return alerts.selectExpr(
        "alert_id", *text_exprs, f"{_EVIDENCE_TEXT} AS evidence_text", *code_exprs
    )


def _payload_json() -> str:
    """Return a SQL expression that serializes an alert's ticket payload as a JSON object."""
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in _PAYLOAD.items())
    return documents.serialize_json(f"named_struct({struct_args})")


def build_local_tickets(
    alerts: DataFrame, number_offset: int, opened_ts: str, order_by: list[Column | str]
) -> DataFrame:
    """Build one ticket per alert, numbered from ``number_offset + 1`` in ``order_by`` order.

    ``opened_ts`` is a SQL expression for the creation timestamp.
    """
    return number_rows(alerts, "nth", *order_by).selectExpr(
        "md5('ticket for ' || alert_id) AS sys_id",
        f"format_string('INC%07d', nth + {number_offset}L) AS ticket_number",
        "alert_id",
        f"{_PAYLOAD['short_description']} AS short_description",
        f"{_payload_json()} AS payload",
        f"{quoted(LOCAL_SINK)} AS sink",
        f"{opened_ts} AS created_ts",
    )


def build_helpdesk_requests(alerts: DataFrame) -> DataFrame:
    return alerts.selectExpr("alert_id AS request_id", f"{_payload_json()} AS request")


def parse_helpdesk_tickets(
    alerts: DataFrame, responses: DataFrame, opened_ts: str
) -> DataFrame:
    """Parse help desk responses into tickets that have a number and an ID, deduplicated by ID."""
    joined = alerts.join(
        responses.withColumnRenamed("request_id", "alert_id"), "alert_id"
    )
    confirmed = joined.selectExpr(
        "get_json_object(reply, '$.result.sys_id') AS sys_id",
        "get_json_object(reply, '$.result.number') AS ticket_number",
        "alert_id",
        "get_json_object(reply, '$.result.short_description') AS short_description",
        "get_json_object(reply, '$.result') AS payload",
        f"{quoted(HELPDESK_SINK)} AS sink",
        f"{opened_ts} AS created_ts",
    ).filter("sys_id != '' AND ticket_number != ''")
    return earliest_per_key(confirmed, ["sys_id"], ["alert_id"])


def relink_alerts(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return alerts with a missing or stale link, updated to reference their latest ticket.

    ``previous_sys_id`` holds the old link. Ties on creation time go to the smallest ticket ID.
    """
    links = tickets.filter("alert_id IS NOT NULL").selectExpr(
        "alert_id",
        "created_ts",
        "struct(ticket_number, sys_id AS ticket_sys_id, sink) AS link",
    )
    latest = earliest_per_key(
        links, ["alert_id"], ["-unix_micros(created_ts)", "link.ticket_sys_id"]
    )
    is_unchanged = " AND ".join(f"{name} <=> link.{name}" for name in TICKET_LINK)
    stale = alerts.join(latest.drop("created_ts"), "alert_id").filter(
        f"NOT ({is_unchanged})"
    )
    return stale.selectExpr(
        *(
            f"link.{name} AS {name}" if name in TICKET_LINK else name
            for name in alerts.columns
        ),
        "ticket_sys_id AS previous_sys_id",
    )
