"""Replay dead letters to the telemetry log and report the outcome of each."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import times
from mastwatch.operators import messages
from mastwatch.operators.frames import extend
from mastwatch.operators.joins import join_facts, union_by_name
from mastwatch.operators.ranking import number_rows
from mastwatch.schemas import ARRIVAL_ORDER, MEASUREMENT_KEY, MESSAGE_POSITION
from mastwatch.session import stage_to_parquet
from mastwatch.sources.spans import TimeRange
from mastwatch.sources.warehouse import Warehouse

_DEAD_LETTER_KEY = ["origin", "letter_partition", "letter_offset"]


def replay_to_log(warehouse: Warehouse, replay_ts: datetime) -> DataFrame:
    """Append dead-letter payloads to the log as of ``replay_ts``, and return the replay records.

    The messages go to a new log partition. Dead letters 'stored' before ingestion began come
    first, then the 'new' ones, each in arrival order. Every dead letter gets a replay record, which
    identifies its new message unless it was skipped. Idempotent for a given ``replay_ts``.
    """
    log_table = warehouse["metric_messages"]
    token = f"replay.{times.to_micros(replay_ts)}"
    stored_df, new_df = warehouse["dead_letters"].split_at("ingestion.")
    dead_letters_df = union_by_name(
        extend(stored_df, origin="'stored'"), extend(new_df, origin="'new'")
    )
    dead_letters_df = extend(
        dead_letters_df, letter_partition="msg_partition", letter_offset="msg_offset"
    )
    dead_letters_df = dead_letters_df.dropDuplicates(_DEAD_LETTER_KEY)
    (next_partition,) = (
        log_table.read().selectExpr("coalesce(max(msg_partition) + 1, 0)").first()
    )
    payloads_df = messages.unwrap_dead_letters(dead_letters_df, *_DEAD_LETTER_KEY)
    messages_df = extend(
        number_rows(payloads_df, "nth", F.desc("origin"), *ARRIVAL_ORDER),
        msg_partition=f"{next_partition}L",
        msg_offset="nth - 1",
        ingest_ts=times.timestamp_literal(replay_ts),
    )
    records_df = dead_letters_df.select(*_DEAD_LETTER_KEY).join(
        messages_df, _DEAD_LETTER_KEY, "left"
    )
    replays_df = warehouse["letter_replays"].append(records_df, token)
    log_table.append(replays_df.filter("msg_offset IS NOT NULL"), token)
    return replays_df


def get_replay_outcomes(
    warehouse: Warehouse, replays_df: DataFrame, replay_ts: datetime
) -> DataFrame:
    """Return each dead letter's replay outcome: 'added', 'duplicate', 'rejected' or 'skipped'."""
    position_cols = list(MESSAGE_POSITION)
    audit_df, quarantine_df = warehouse.read_all(
        "raw_audit", "quarantine", span=TimeRange.between(replay_ts, replay_ts)
    )
    valid_df = stage_to_parquet(
        messages.decode_normalised(audit_df, "payload").select(
            *position_cols, *MEASUREMENT_KEY
        )
    )
    clean_df = warehouse.read("cell_metrics", TimeRange.of_cells(valid_df)).selectExpr(
        *MEASUREMENT_KEY, "latency_ms", "struct(msg_partition, msg_offset) AS winner"
    )
    processed_df = union_by_name(
        join_facts(valid_df, clean_df, MEASUREMENT_KEY),
        quarantine_df.select(*position_cols, "error_class"),
    )
    outcome_expr = """
        CASE
            WHEN msg_offset IS NULL THEN 'skipped'
            WHEN error_class IS NOT NULL THEN 'rejected'
            WHEN winner = struct(msg_partition, msg_offset) THEN 'added'
            WHEN cell_id IS NOT NULL THEN 'duplicate'
        END"""
    return extend(
        replays_df.join(processed_df, position_cols, "left"), outcome=outcome_expr
    ).selectExpr(
        "origin",
        "letter_partition AS msg_partition",
        "letter_offset AS msg_offset",
        "outcome",
        "error_class",
        *MEASUREMENT_KEY,
        "latency_ms",
    )
