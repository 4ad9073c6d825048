"""Deduplicate measurements, keeping the first message to arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.operators import validation
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.joins import join_facts
from mastwatch.operators.ranking import earliest_per_key
from mastwatch.schemas import (
    ARRIVAL_ORDER,
    MEASUREMENT,
    MEASUREMENT_KEY,
    MESSAGE_POSITION,
)
from mastwatch.session import checkpoint_reliably


def deduplicate_by_first_arrival(validated: DataFrame) -> DataFrame:
    """Keep the first valid message to arrive per cell and event time, even if later ones differ."""
    valid = validated.filter(validation.IS_VALID).select(*MEASUREMENT, *ARRIVAL_ORDER)
    return earliest_per_key(valid, MEASUREMENT_KEY, ARRIVAL_ORDER)


def to_clean(events: DataFrame) -> DataFrame:
    """Project events to the clean table schema, keeping the source message position for lineage."""
    return events.selectExpr(
        *MEASUREMENT,
        "false AS is_duplicate",
        "ingest_ts AS processed_ts",
        *MESSAGE_POSITION,
    )


def mark_stored(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``is_stored``: true if the event's key exists in the clean table, otherwise null."""
    existing_keys = existing.selectExpr(*MEASUREMENT_KEY, "true AS is_stored")
    return join_facts(events, existing_keys, MEASUREMENT_KEY, "left")


def classify_deliveries(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each valid message's ``deliveries`` and ``outcome``: 'stored', 'first' or 'repeat'."""
    valid = validated.filter(validation.IS_VALID)
    messages = checkpoint_reliably(
        aggregate_by(valid, [*MEASUREMENT_KEY, *ARRIVAL_ORDER], deliveries="count(*)")
    )
    # Join first arrivals on message position, which stays unique however often an event is resent.
    first_arrivals = earliest_per_key(messages, MEASUREMENT_KEY, ARRIVAL_ORDER)
    first_positions = first_arrivals.selectExpr(*MESSAGE_POSITION, "true AS is_first")
    marked = mark_stored(messages, existing).join(
        first_positions, list(MESSAGE_POSITION), "left"
    )
    return marked.selectExpr(
        *MESSAGE_POSITION,
        *MEASUREMENT_KEY,
        "deliveries",
        "CASE WHEN is_stored THEN 'stored' WHEN is_first THEN 'first' ELSE 'repeat' END AS outcome",
    )
