"""Column names, allowed values and the declared schema of every table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

TECHNOLOGIES = ("4G", "5G")
NETWORK_STATUSES = ("UP", "DOWN")
SITE_TYPES = ("urban", "suburban", "highway")
INCIDENT_TYPES = ("CONGESTION", "HARDWARE", "OUTAGE", "INTERFERENCE")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ERROR_CLASSES = ("missing_field", "schema_fail", "range_fail")

METRICS = {
    "active_users": "int",
    "throughput_mbps": "double",
    "latency_ms": "double",
    "packet_loss_pct": "double",
    "signal_strength_dbm": "double",
    "cpu_usage_pct": "double",
    "memory_usage_pct": "double",
}
MEASUREMENT = {
    "cell_id": "string",
    "event_ts": "timestamp",
    "site_id": "string",
    "region": "string",
    "technology": "string",
    **METRICS,
    "network_status": "string",
}
MEASUREMENT_KEY = ["cell_id", "event_ts"]

MESSAGE_POSITION = {"msg_partition": "bigint", "msg_offset": "bigint"}
MESSAGE = {
    **MESSAGE_POSITION,
    "ingest_ts": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
ARRIVAL_ORDER = ["ingest_ts", "msg_partition", "msg_offset"]
OFFSET_RANGE = {
    "msg_partition": "bigint",
    "low_offset": "bigint",
    "high_offset": "bigint",
}

SITE = {
    "site_id": "string",
    "region": "string",
    "latitude": "double",
    "longitude": "double",
    "site_type": "string",
}
CELL = {
    "cell_id": "string",
    "site_id": "string",
    "technology": "string",
    "band": "string",
    "max_capacity_users": "int",
    "is_repeat_offender": "boolean",
}
TOPOLOGY_RECORD = {"change_id": "bigint", "entity": "string", **SITE, **CELL}

INCIDENT = {
    "incident_id": "string",
    "cell_id": "string",
    "incident_type": "string",
    "start_ts": "timestamp",
    "end_ts": "timestamp",
    "severity": "string",
}
INCIDENT_NOTICE = {
    "change_id": "bigint",
    "change_kind": "string",
    **INCIDENT,
    "sent_ts": "timestamp",
}

HOURLY = {
    "cell_id": "string",
    "hour_ts": "timestamp",
    "site_id": "string",
    "region": "string",
    "technology": "string",
    "avg_latency_ms": "double",
    "p95_latency_ms": "double",
    "avg_throughput_mbps": "double",
    "avg_packet_loss_pct": "double",
    "max_active_users": "int",
    "avg_cpu_usage_pct": "double",
    "sample_count": "bigint",
    "anomaly_count": "bigint",
}
HOURLY_KEY = ["cell_id", "hour_ts"]
DAILY = {
    "site_id": "string",
    "day_ts": "date",
    "region": "string",
    "avg_latency_ms": "double",
    "avg_throughput_mbps": "double",
    "avg_packet_loss_pct": "double",
    "max_active_users": "int",
    "outage_minutes": "double",
    "anomaly_count": "bigint",
}
DAILY_KEY = ["site_id", "day_ts"]

QUALITY_COUNTS = (
    "records_received",
    "records_valid",
    "records_invalid",
    "records_duplicate",
    *ERROR_CLASSES,
)
QUALITY_SNAPSHOT = {
    "snapshot_ts": "timestamp",
    **dict.fromkeys(QUALITY_COUNTS, "bigint"),
    "db_error": "bigint",
    "consumer_lag": "bigint",
    "freshness_seconds": "double",
    "records_per_sec": "double",
    "processing_latency_ms": "double",
}

ALERT_METRICS = {
    **{name: dtype for name, dtype in MEASUREMENT.items() if name != "event_ts"},
    "max_capacity_users": "int",
}
EXPLANATION = {
    "possible_cause": "string",
    "evidence": "array<string>",
    "recommended_action": "string",
    "source": "string",
}
TICKET_LINK = {"ticket_number": "string", "ticket_sys_id": "string", "sink": "string"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for DataFrame readers and ``from_json``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        required: Columns that every write supplies, with their types.
        optional: Columns that writers and older files may omit; missing columns are read as null.
        key: Primary key columns. Empty for logs.
        revisable: Whether writes are upserts, replacing the stored row with the same key.
        dated_by: The timestamp column whose UTC date partitions the table.
        arrives_by: Sort columns for replay: a timestamp followed by any tie-breakers.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    revisable: bool = False
    dated_by: str | None = None
    arrives_by: Sequence[str] = ()

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}


_MESSAGE_LOG = TableSpec(MESSAGE, arrives_by=ARRIVAL_ORDER)
_OFFSET_POLL = {"poll_ts": "timestamp", **OFFSET_RANGE, "committed_offset": "bigint"}
_REPLY = {
    "reply_id": "bigint",
    "alert_id": "string",
    "http_status": "int",
    "elapsed_ms": "int",
    "body": "binary",
}

_FEED_TABLES = {
    "metric_messages": _MESSAGE_LOG,
    "dead_letters": _MESSAGE_LOG,
    "consumer_offsets": TableSpec(_OFFSET_POLL),
    "helpdesk_replies": TableSpec(_REPLY),
    "model_replies": TableSpec(
        {**_REPLY, "cell_id": "string", "event_ts": "timestamp"}
    ),
    "topology_feed": TableSpec(TOPOLOGY_RECORD),
    "incident_feed": TableSpec(INCIDENT_NOTICE),
}

_NETWORK_TABLES = {
    "sites": TableSpec(SITE, key=["site_id"], revisable=True),
    "cells": TableSpec(CELL, key=["cell_id"], revisable=True),
    "incidents": TableSpec(
        {**INCIDENT, "created_ts": "timestamp"},
        optional={"last_change_id": "bigint"},
        key=["incident_id"],
        revisable=True,
    ),
    "rejected_topology": TableSpec(
        {**TOPOLOGY_RECORD, "reason": "string"}, key=["change_id"]
    ),
    "rejected_notices": TableSpec(
        {**INCIDENT_NOTICE, "reason": "string"}, key=["change_id"]
    ),
}

_ROUTED_EVENT = {
    **MESSAGE_POSITION,
    "ingest_ts": "timestamp",
    **MEASUREMENT,
    "age_seconds": "double",
    "route": "string",
}
_INGESTION_TABLES = {
    "cell_metrics": TableSpec(
        {**MEASUREMENT, "is_duplicate": "boolean", "processed_ts": "timestamp"},
        optional=MESSAGE_POSITION,
        key=MEASUREMENT_KEY,
        dated_by="event_ts",
        arrives_by=["processed_ts"],
    ),
    "raw_audit": TableSpec(
        {**MESSAGE_POSITION, "ingest_ts": "timestamp", "payload": "string"},
        dated_by="ingest_ts",
    ),
    "quarantine": TableSpec(
        {
            **MESSAGE_POSITION,
            "ingest_ts": "timestamp",
            "error_class": "string",
            "error_reason": "string",
            "payload": "string",
            "raw_value": "binary",
        },
        dated_by="ingest_ts",
    ),
    "quality_snapshots": TableSpec(
        {**QUALITY_SNAPSHOT, "newest_event_ts": "timestamp"},
        key=["snapshot_ts"],
        revisable=True,
    ),
    "write_failures": TableSpec(
        {"failed_ts": "timestamp", "batch": "string", "error": "string"}
    ),
    "published_messages": _MESSAGE_LOG,
    "replayed_messages": _MESSAGE_LOG,
    "letter_replays": TableSpec(
        {
            "origin": "string",
            "letter_partition": "bigint",
            "letter_offset": "bigint",
            **MESSAGE,
        }
    ),
    "reader_positions": TableSpec(
        {"msg_partition": "bigint", "committed_offset": "bigint"}
    ),
    "reader_polls": TableSpec({"poll_no": "int", **_OFFSET_POLL}),
    "distinct_events": TableSpec(
        {**MEASUREMENT, **MESSAGE_POSITION}, dated_by="event_ts"
    ),
    "timely_events": TableSpec(_ROUTED_EVENT, dated_by="event_ts"),
    "untimely_events": TableSpec(_ROUTED_EVENT, dated_by="ingest_ts"),
}

_ANALYTICS_TABLES = {
    "hourly_cells": TableSpec(
        HOURLY, key=HOURLY_KEY, revisable=True, dated_by="hour_ts"
    ),
    "daily_sites": TableSpec(DAILY, key=DAILY_KEY, revisable=True),
    "active_cell_sketches": TableSpec(
        {
            "region": "string",
            "hour_ts": "timestamp",
            "sample_count": "bigint",
            "sketch": "binary",
        },
        key=["region", "hour_ts"],
        revisable=True,
        dated_by="hour_ts",
    ),
    "latest_cell_metrics": TableSpec(
        {**MEASUREMENT, "max_capacity_users": "int"}, key=["cell_id"], revisable=True
    ),
    "health_minutes": TableSpec(
        {
            "as_of": "timestamp",
            "samples": "bigint",
            "active_cells": "bigint",
            "up_samples": "bigint",
            "sum_latency_ms": "double",
            "sum_throughput_mbps": "double",
            "sum_packet_loss_pct": "double",
        },
        key=["as_of"],
        revisable=True,
    ),
    "health_cells": TableSpec(
        {"cell_id": "string", "as_of": "timestamp"},
        key=["cell_id", "as_of"],
        dated_by="as_of",
    ),
}

_DETECTION_TABLES = {
    "anomaly_scores": TableSpec(
        {
            "cell_id": "string",
            "event_ts": "timestamp",
            "anomaly_score": "double",
            "is_anomaly": "boolean",
            "model_version": "string",
            "detected_ts": "timestamp",
        },
        optional={"forced": "boolean"},
        key=[*MEASUREMENT_KEY, "model_version"],
        dated_by="event_ts",
        arrives_by=["detected_ts"],
    ),
    "load_features": TableSpec(
        {
            "cell_id": "string",
            "event_ts": "timestamp",
            "prev_event_ts": "timestamp",
            "utilization": "double",
            "d_latency_ms": "double",
            "d_throughput_mbps": "double",
        },
        key=MEASUREMENT_KEY,
        dated_by="event_ts",
    ),
    "last_reports": TableSpec(
        {
            "cell_id": "string",
            "first_ts": "timestamp",
            "event_ts": "timestamp",
            "processed_ts": "timestamp",
            "latency_ms": "double",
            "throughput_mbps": "double",
        },
        key=["cell_id"],
        revisable=True,
    ),
}

_ALERTING_TABLES = {
    "alerts": TableSpec(
        {
            "alert_id": "string",
            "event_ts": "timestamp",
            "site_id": "string",
            "cell_id": "string",
            "severity": "string",
            "alert_type": "string",
            "metrics": f"struct<{to_ddl(ALERT_METRICS)}>",
            "anomaly_score": "double",
            "created_ts": "timestamp",
        },
        optional={
            "possible_cause": "string",
            "evidence": f"struct<{to_ddl(EXPLANATION)}, llm_summary string>",
            "recommended_action": "string",
            **TICKET_LINK,
        },
        key=["alert_id"],
        revisable=True,
        dated_by="event_ts",
    ),
    "tickets": TableSpec(
        {
            "sys_id": "string",
            "ticket_number": "string",
            "alert_id": "string",
            "short_description": "string",
            "payload": "string",
            "sink": "string",
            "created_ts": "timestamp",
        },
        key=["sys_id"],
    ),
    "alert_summaries": TableSpec(
        {
            "alert_id": "string",
            "possible_cause": "string",
            "summary": "string",
            "source": "string",
        },
        key=["alert_id"],
        revisable=True,
    ),
    "waiting_anomalies": TableSpec(
        {
            **MEASUREMENT,
            "max_capacity_users": "int",
            "anomaly_score": "double",
            "detected_ts": "timestamp",
        }
    ),
    "alert_clock": TableSpec({"detected_ts": "timestamp"}),
    "spaced_alerts": TableSpec(
        {
            "cell_id": "string",
            "event_ts": "timestamp",
            "alert_no": "bigint",
            "model_version": "string",
            "anomaly_score": "double",
            "severity": "string",
        },
        key=MEASUREMENT_KEY,
        dated_by="event_ts",
    ),
    "cell_cooldowns": TableSpec(
        {"cell_id": "string", "last_alert_ts": "timestamp", "alerts_so_far": "bigint"},
        key=["cell_id"],
        revisable=True,
    ),
}

TABLES = {
    **_FEED_TABLES,
    **_NETWORK_TABLES,
    **_INGESTION_TABLES,
    **_ANALYTICS_TABLES,
    **_DETECTION_TABLES,
    **_ALERTING_TABLES,
}
