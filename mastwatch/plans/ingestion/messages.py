"""Batch parsing, validation, storage and publishing of telemetry messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs import ingestion, network
from mastwatch.operators import duplicates, listings, messages, validation
from mastwatch.operators.frames import repartition_if_small
from mastwatch.plans.defaults import AS_OF
from mastwatch.schemas import MEASUREMENT, MESSAGE_POSITION
from mastwatch.settings import DEFAULT_LIST_LIMIT, AgeLimits
from mastwatch.sources.warehouse import Source, Warehouse, open_warehouse


def judged_log(warehouse: Warehouse, limits: AgeLimits = AgeLimits()) -> DataFrame:
    """Return the warehouse's full message log with validation results."""
    return ingestion.validate_log(warehouse, warehouse.read("metric_messages"), limits)


def read_dedup_candidates(warehouse: Warehouse) -> DataFrame:
    """Read the stored measurements that messages in the log could duplicate."""
    return ingestion.get_dedup_candidates(warehouse, warehouse.read("metric_messages"))


def parse_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message's payload shape and typed event fields; unparseable fields are null."""
    log = open_warehouse(spark, source).read("metric_messages")
    return validation.parse(repartition_if_small(log)).select(
        *MESSAGE_POSITION, "shape", *MEASUREMENT
    )


def validate_messages(
    spark: SparkSession, source: Source, limits: AgeLimits = AgeLimits()
) -> DataFrame:
    """Return each message's first failed validation stage and error class, both null if valid."""
    validated = judged_log(open_warehouse(spark, source), limits)
    return validated.select(*MESSAGE_POSITION, "stage", "error_class")


def quarantine_messages(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Store rejected messages with their reason and raw bytes, and return the quarantine table."""
    warehouse = open_warehouse(spark, source, out_dir)
    ingestion.append_unlogged_records(
        warehouse["quarantine"], messages.quarantine_records(judged_log(warehouse))
    )
    return warehouse.read("quarantine")


def publish_dead_letters(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Append rejected messages to the dead-letter log and return the published records."""
    warehouse = open_warehouse(spark, source, out_dir)
    dead_letters = messages.dead_letters(
        messages.quarantine_records(judged_log(warehouse))
    )
    return messages.describe_dead_letters(
        ingestion.append_unlogged_records(warehouse["dead_letters"], dead_letters)
    )


def append_raw_audit(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Append normalised valid messages to the audit log and return it with three fields decoded."""
    warehouse = open_warehouse(spark, source, out_dir)
    ingestion.append_unlogged_records(
        warehouse["raw_audit"], messages.audit_records(judged_log(warehouse))
    )
    audit_log = warehouse.read("raw_audit")
    decoded = messages.decode_normalised(audit_log, "payload")
    return decoded.select(*audit_log.columns, "cell_id", "event_ts", "latency_ms")


def flag_duplicate_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each valid message as a first delivery, a duplicate or already stored."""
    warehouse = open_warehouse(spark, source)
    return duplicates.classify_deliveries(
        judged_log(warehouse), read_dedup_candidates(warehouse)
    )


def recent_invalid_messages(
    spark: SparkSession, source: Source, limit: int = DEFAULT_LIST_LIMIT
) -> DataFrame:
    """Return the latest rejected messages with their error class and reason."""
    rejected = judged_log(open_warehouse(spark, source)).filter(validation.IS_REJECTED)
    return listings.recent_rejects(rejected, limit)


def ingest_backfill(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    limits: AgeLimits = AgeLimits(),
) -> DataFrame:
    """Backfill the full message log in one batch and report the changes per cell and day."""
    warehouse = open_warehouse(spark, source, out_dir)
    return ingestion.backfill(warehouse, warehouse.read("metric_messages"), limits)


def encode_messages(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored measurements as a message log and return the decoded messages."""
    warehouse = open_warehouse(spark, source, out_dir)
    log = warehouse["published_messages"].replace(
        messages.encode(warehouse.read("cell_metrics"))
    )
    string_messages = log.selectExpr(
        "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )
    return messages.decode_normalised(string_messages, "msg_value")


def recover_dead_letters(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    limits: AgeLimits = AgeLimits(),
) -> DataFrame:
    """Load the topology feed, then store and return dead-lettered events that are now valid."""
    warehouse = open_warehouse(spark, source, out_dir)
    network.load_topology(warehouse, warehouse.read("topology_feed"))
    return ingestion.reprocess_dead_letters(warehouse, as_of, limits).select(
        *MEASUREMENT, *MESSAGE_POSITION
    )
