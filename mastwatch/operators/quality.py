"""Ingestion quality metrics: message counts, data freshness and consumer lag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import times
from mastwatch.operators.duplicates import mark_stored
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_facts, union_by_name
from mastwatch.operators.ranking import top_n
from mastwatch.operators.slices import between
from mastwatch.operators.validation import IS_VALID
from mastwatch.schemas import (
    ERROR_CLASSES,
    MEASUREMENT_KEY,
    MESSAGE_POSITION,
    QUALITY_COUNTS,
    QUALITY_SNAPSHOT,
)
from mastwatch.settings import SNAPSHOT_PERIOD

# The validation result columns required by the metrics in this module.
VALIDATION_RESULT_COLUMNS = [*MEASUREMENT_KEY, "ingest_ts", "stage", "error_class"]


def message_counts(validation_results: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row of counts. A valid message is a duplicate unless it adds a new measurement."""
    valid_keys = [f"IF({IS_VALID}, {name}, NULL) AS {name}" for name in MEASUREMENT_KEY]
    key_counts = mark_stored(
        aggregate_by(
            validation_results, [*valid_keys, "error_class"], copies="count(*)"
        ),
        stored,
    )
    count_exprs = {
        "records_received": "copies",
        "records_valid": "IF(error_class IS NULL, copies, 0)",
        "records_invalid": "IF(error_class IS NULL, 0, copies)",
        "records_duplicate": "IF(error_class IS NULL, IF(is_stored, copies, copies - 1), 0)",
        **{name: f"IF(error_class = '{name}', copies, 0)" for name in ERROR_CLASSES},
    }
    return aggregate_by(
        key_counts,
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()},
    )


def find_new_measurement_keys(
    validation_results: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return valid measurement keys not yet in ``stored``, with their earliest ingestion time."""
    first_seen = aggregate_by(
        validation_results.filter(IS_VALID),
        MEASUREMENT_KEY,
        processed_ts="min(ingest_ts)",
    )
    return join_facts(first_seen, stored, MEASUREMENT_KEY, "left_anti")


def period_counts(
    validation_results: DataFrame, new_measurements: DataFrame
) -> DataFrame:
    """Return non-cumulative message counts for each snapshot period.

    ``new_measurements`` holds the newly stored measurements.
    """
    period_end = times.shift_timestamp(
        times.floor_to("ingest_ts", SNAPSHOT_PERIOD), SNAPSHOT_PERIOD
    )
    messages = validation_results.selectExpr(
        "ingest_ts", "event_ts", "error_class", f"{IS_VALID} AS is_valid"
    )
    inserts = new_measurements.selectExpr(
        "processed_ts AS ingest_ts", "true AS is_addition"
    )
    return aggregate_by(
        union_by_name(messages, inserts),
        [f"{period_end} AS snapshot_ts"],
        records_received="count(is_valid)",
        records_valid="count_if(is_valid)",
        records_invalid="count_if(NOT is_valid)",
        records_duplicate="count_if(is_valid) - count(is_addition)",
        **{name: f"count_if(error_class = '{name}')" for name in ERROR_CLASSES},
        newest_event_ts="max(event_ts) FILTER (WHERE is_valid)",
    )


def build_snapshots(
    periods: DataFrame,
    stored_snapshots: DataFrame,
    lags: DataFrame,
    latest_stored_ts: datetime | None = None,
    failed_writes: int = 0,
    seconds_spent: float = 0.0,
) -> DataFrame:
    """Build the snapshots that ``periods`` add or update, continuing the stored running totals.

    Every input is reduced to one row per period before the running totals are computed, so the
    window holds 2,880 rows per day of input, regardless of message volume.

    Args:
        periods: Output of :func:`period_counts`. A period may already have a stored snapshot.
        stored_snapshots: Existing snapshots, starting with the last one before ``periods``. If a
            period has several, the highest counts are used.
        lags: Output of :func:`consumer_lag`.
        latest_stored_ts: The latest event time in the clean table before the first snapshot.
        seconds_spent: Time taken to process the messages in ``periods``.
    """
    new_counts = periods.selectExpr(
        "snapshot_ts",
        "newest_event_ts",
        *(f"{name} AS new_{name}" for name in QUALITY_COUNTS),
    )
    stored_counts = stored_snapshots.select(
        "snapshot_ts", "newest_event_ts", *QUALITY_COUNTS
    )
    period_lags = aggregate_by(
        lags,
        [f"{times.ceil_to('poll_ts', SNAPSHOT_PERIOD)} AS snapshot_ts"],
        consumer_lag="max_by(consumer_lag, poll_ts)",
    )
    combined = union_by_name(new_counts, stored_counts, period_lags).repartition(1)
    by_period = aggregate_by(
        combined,
        ["snapshot_ts"],
        **{name: f"max({name})" for name in combined.columns[1:]},
    )
    running_window = "OVER (ORDER BY snapshot_ts ROWS UNBOUNDED PRECEDING)"
    totals = extend(
        by_period,
        **{
            name: f"coalesce(max({name}) {running_window}, 0) + coalesce(sum(new_{name}) {running_window}, 0)"
            for name in QUALITY_COUNTS
        },
        newest_event_ts=f"max(newest_event_ts) {running_window}",
        consumer_lag=f"last(consumer_lag) IGNORE NULLS {running_window}",
        is_affected=f"count(new_records_received) {running_window} > 0",
        has_snapshot="coalesce(records_received, new_records_received) IS NOT NULL",
    )
    stored_ts_literal = (
        times.timestamp_literal(latest_stored_ts) if latest_stored_ts else "NULL"
    )
    batch_size = "greatest(sum(new_records_received) OVER (), 1)"
    snapshots = extend(
        totals,
        own_rows="records_received - lag(records_received, 1, 0) OVER (ORDER BY snapshot_ts)",
        newest_event_ts=f"greatest(newest_event_ts, {stored_ts_literal})",
        processing_latency_ms=f"{seconds_spent * 1000}D / {batch_size}",
    )
    return extend(
        snapshots.filter("is_affected AND has_snapshot"),
        db_error=f"{failed_writes}L",
        freshness_seconds=times.seconds_between("newest_event_ts", "snapshot_ts"),
        records_per_sec=f"own_rows / {SNAPSHOT_PERIOD.total_seconds()}D",
    ).select(*QUALITY_SNAPSHOT, "newest_event_ts")


def latest_snapshots(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    return top_n(snapshots.select(*QUALITY_SNAPSHOT), limit, F.desc("snapshot_ts"))


def snapshot_series(snapshots: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return throughput, lag, latency and cumulative error counts within a range, in time order."""
    series = between(snapshots, "snapshot_ts", start, end).select(
        "snapshot_ts",
        "records_per_sec",
        "consumer_lag",
        "processing_latency_ms",
        "records_invalid",
        "records_duplicate",
        *ERROR_CLASSES,
    )
    return series.orderBy("snapshot_ts")


def count_written_by_partition(
    audit: DataFrame,
    quarantine: DataFrame,
    dead_letters: DataFrame,
    new_measurements: DataFrame,
) -> DataFrame:
    """Count the distinct messages written to each layer, per log partition."""
    position_cols = list(MESSAGE_POSITION)
    writes = union_by_name(
        audit.selectExpr(*position_cols, "true AS audited"),
        quarantine.selectExpr(*position_cols, "true AS rejected"),
        dead_letters.selectExpr(
            "source_partition AS msg_partition",
            "source_offset AS msg_offset",
            "true AS lettered",
        ),
        new_measurements.selectExpr(*position_cols, "true AS won"),
    )
    per_message = aggregate_by(
        writes,
        position_cols,
        audited="any(audited)",
        rejected="any(rejected)",
        lettered="any(lettered)",
        won="count(won)",
    )
    return aggregate_by(
        per_message,
        ["msg_partition"],
        raw_messages="count(audited)",
        quarantined="count(rejected)",
        dead_lettered="count(lettered)",
        clean_added="sum(won)",
        next_offset="max(msg_offset) + 1",
    )


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Count unread messages per poll, starting at the earliest offset if none is committed."""
    current_offset = "IF(committed_offset >= 0, committed_offset, low_offset)"
    return aggregate_by(
        offsets,
        ["poll_ts"],
        partition_count="count(*)",
        consumer_lag=f"sum(greatest(high_offset - {current_offset}, 0))",
    )


def log_extent(log: DataFrame) -> DataFrame:
    """Return each partition's earliest offset and the next offset to be written."""
    offset_aggs = {
        "low_offset": "min(msg_offset)",
        "high_offset": "max(msg_offset) + 1",
    }
    return aggregate_by(log, ["msg_partition"], **offset_aggs)


def latest_event_time(measurements: DataFrame) -> datetime | None:
    latest_micros = measurements.selectExpr("unix_micros(max(event_ts))").first()[0]
    return None if latest_micros is None else times.from_micros(latest_micros)


def freshness(measurements: DataFrame, cells: DataFrame, as_of: datetime) -> DataFrame:
    """Return the age of the latest measurement per cell and network-wide; null if there is none."""
    latest = aggregate_by(measurements, ["cell_id"], last_event_ts="max(event_ts)")
    per_cell = cells.select("cell_id").join(latest, "cell_id", "left")
    scopes = union_by_name(
        per_cell.selectExpr("'cell' AS scope", "cell_id AS scope_id", "last_event_ts"),
        measurements.selectExpr(
            "'network' AS scope", "'all' AS scope_id", "max(event_ts) AS last_event_ts"
        ),
    )
    age_seconds = times.seconds_between("last_event_ts", times.timestamp_literal(as_of))
    return extend(scopes, freshness_seconds=age_seconds)
