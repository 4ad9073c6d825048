"""Batch ingestion jobs: backfill archives and reprocess dead letters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators import duplicates, messages, validation
from mastwatch.operators.frames import extend, repartition_if_small, aggregate_by
from mastwatch.operators.joins import union_by_name
from mastwatch.schemas import ARRIVAL_ORDER, MEASUREMENT_KEY
from mastwatch.session import checkpoint_reliably, run_concurrently
from mastwatch.settings import AgeLimits
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.tables import Table
from mastwatch.sources.warehouse import Warehouse


def validate_log(
    warehouse: Warehouse, log_df: DataFrame, limits: AgeLimits = AgeLimits()
) -> DataFrame:
    """Validate messages against the warehouse's current topology."""
    return validation.validate(
        repartition_if_small(log_df), *warehouse.read_all("cells", "sites"), limits
    )


def get_dedup_candidates(
    warehouse: Warehouse, log_df: DataFrame, limits: AgeLimits = AgeLimits()
) -> DataFrame:
    """Return the stored measurements that a valid message could duplicate, given the age limits."""
    ingest_range = TimeRange.of(log_df, "ingest_ts")
    min_event_micros = ingest_range.first - times.duration_to_micros(limits.max_age)
    max_event_micros = ingest_range.last + times.duration_to_micros(limits.max_ahead)
    return warehouse.read("cell_metrics", TimeRange(min_event_micros, max_event_micros))


def append_unlogged_records(table: Table, records_df: DataFrame) -> DataFrame:
    """Append records for messages that no previous run logged. Duplicates within a run are kept."""
    return table.append(records_df.join(table.added(), ARRIVAL_ORDER, "left_anti"))


def get_event_span(validated_df: DataFrame) -> TimeRange:
    """Return the time range covering the cell-hours of the valid messages."""
    return TimeRange.of_cells(validated_df.filter(validation.IS_VALID))


def store_measurements(
    warehouse: Warehouse,
    validated_df: DataFrame,
    span: TimeRange,
    token: str | None = None,
) -> DataFrame:
    """Deduplicate measurements by first arrival, insert the new ones, and return the inserted rows.

    Only stored rows within the messages' :func:`get_event_span` are checked for duplicates.
    """
    clean_df = duplicates.to_clean(
        duplicates.deduplicate_by_first_arrival(validated_df)
    )
    return warehouse["cell_metrics"].insert_absent(clean_df, token, span)


def backfill(
    warehouse: Warehouse, archive_df: DataFrame, limits: AgeLimits
) -> DataFrame:
    """Load an archive, quarantine invalid messages, and summarise the changes per cell and day."""
    existing_df = warehouse.read("cell_metrics")
    validated_df = _checkpoint_validated(validate_log(warehouse, archive_df, limits))
    inserted_df, _ = run_concurrently(
        warehouse.spark,
        lambda: store_measurements(
            warehouse, validated_df, get_event_span(validated_df)
        ),
        lambda: append_unlogged_records(
            warehouse["quarantine"], messages.quarantine_records(validated_df)
        ),
    )
    reconciliation_df = union_by_name(
        existing_df.selectExpr(*MEASUREMENT_KEY, "true AS was_stored"),
        inserted_df.selectExpr(*MEASUREMENT_KEY, "true AS was_added"),
        validated_df.filter(validation.IS_VALID).selectExpr(
            *MEASUREMENT_KEY, "true AS was_offered"
        ),
        warehouse.read("cell_metrics").select(*MEASUREMENT_KEY, "latency_ms"),
    )
    return aggregate_by(
        reconciliation_df,
        ["cell_id", f"{times.utc_date('event_ts')} AS event_date"],
        rows_before="count(was_stored)",
        rows_added="count(was_added)",
        duplicates="count(was_offered) - count(was_added)",
        rows_after="count(latency_ms)",
        avg_latency_ms="avg(latency_ms)",
    )


def reprocess_dead_letters(
    warehouse: Warehouse, as_of: datetime, limits: AgeLimits
) -> DataFrame:
    """Revalidate dead-letter payloads as if they arrived at ``as_of``; return the inserted rows.

    Payloads that fail again are quarantined with the new reason, but are not dead-lettered again.
    """
    as_of_literal = times.timestamp_literal(as_of)
    payloads_df = messages.unwrap_dead_letters(warehouse.read("dead_letters"))
    retry_df = extend(payloads_df, rejected_ts="ingest_ts", ingest_ts=as_of_literal)
    validated_df = _checkpoint_validated(validate_log(warehouse, retry_df, limits))
    deduplicated_df = duplicates.deduplicate_by_first_arrival(
        extend(validated_df, ingest_ts="rejected_ts")
    )
    clean_df = duplicates.to_clean(extend(deduplicated_df, ingest_ts=as_of_literal))
    span = TimeRange.between(as_of - limits.max_age, as_of + limits.max_ahead)
    recovered_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse["cell_metrics"].insert_absent(clean_df, span=span),
        lambda: append_unlogged_records(
            warehouse["quarantine"], messages.quarantine_records(validated_df)
        ),
    )
    return recovered_df


def _checkpoint_validated(validated_df: DataFrame) -> DataFrame:
    return checkpoint_reliably(validation.drop_valid_payloads(validated_df))
