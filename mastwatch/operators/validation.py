"""Parse and validate telemetry messages. Malformed input never raises an error.

Each validated message records the first ``stage`` that it fails, with an ``error_class`` and a
human-readable ``error_reason``; all three are null for valid messages. The failure stages are:

1. the payload is not a JSON object;
2. a field is missing or null;
3. a value violates its rule, or the signal strength cannot be parsed;
4. another field cannot be parsed, or an ID or the region is empty;
5. the event time is too far from the ingestion time;
6. the cell or site is unknown.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame

from mastwatch.functions import documents, times
from mastwatch.functions.events import FIELDS, cast_field, parse_field
from mastwatch.functions.text import case_when, quoted
from mastwatch.operators.frames import extend, with_columns_no_pushdown
from mastwatch.operators.joins import (
    fits_broadcast,
    join_sparse_dimension,
    flag_known_keys,
)
from mastwatch.schemas import MEASUREMENT
from mastwatch.session import stage_to_parquet
from mastwatch.settings import AgeLimits

NOT_AN_OBJECT, INCOMPLETE, OUT_OF_RANGE, UNREADABLE, UNTIMELY, UNKNOWN_PLACE = range(
    1, 7
)
_ERROR_CLASS = {
    NOT_AN_OBJECT: "schema_fail",
    INCOMPLETE: "missing_field",
    OUT_OF_RANGE: "range_fail",
    UNREADABLE: "schema_fail",
    UNTIMELY: "range_fail",
    UNKNOWN_PLACE: "schema_fail",
}

IS_VALID = "stage IS NULL"
IS_REJECTED = "stage IS NOT NULL"

_AGE_MICROS = "(unix_micros(ingest_ts) - unix_micros(event_ts))"


def parse(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Parse the payload into typed event columns, with null for missing or unparseable fields.

    ``shape`` is 'object', 'other' (non-object JSON or a null payload) or 'invalid' (not UTF-8
    JSON), and ``absent_fields`` lists the fields that are missing or null.
    """
    decoded = with_columns_no_pushdown(messages, _text=documents.decode_utf8(value))
    json_keys = [field.member for field in FIELDS]
    raw_json = with_columns_no_pushdown(
        decoded, _attempt=documents.parse_json_fields("_text", json_keys)
    )
    extracted = with_columns_no_pushdown(
        raw_json, _members=documents.null_if_malformed("_attempt")
    )
    missing_args = ", ".join(
        f"IF(_members.{f.member} IS NULL, '{f.member}', NULL)" for f in FIELDS
    )
    parsed = with_columns_no_pushdown(
        extracted,
        shape=f"""
            CASE
                WHEN _members IS NOT NULL THEN 'object'
                WHEN {value} IS NULL OR try_parse_json(_text) IS NOT NULL THEN 'other'
                ELSE 'invalid'
            END""",
        absent_fields=f"concat_ws(', ', {missing_args})",
    )
    # Parse a few fields per step to keep each generated method small enough for the JIT compiler.
    for fields in batched(FIELDS, 4):
        field_exprs = {
            f"_{field.column}": parse_field(field, "_members", "_text")
            for field in fields
        }
        parsed = with_columns_no_pushdown(parsed, **field_exprs)
    typed = with_columns_no_pushdown(
        parsed, **{f.column: cast_field(f, f"_{f.column}") for f in FIELDS}
    )
    return typed.select(*messages.columns, "shape", "absent_fields", *MEASUREMENT)


def route_by_age(limits: AgeLimits) -> str:
    """Return SQL that classifies an event as 'future', 'too_old' or 'accepted' at ingestion."""
    return f"""
        CASE
            WHEN {_AGE_MICROS} < {-times.duration_to_micros(limits.max_ahead)}L THEN 'future'
            WHEN {_AGE_MICROS} > {times.duration_to_micros(limits.max_age)}L THEN 'too_old'
            ELSE 'accepted'
        END"""


def validate_events(messages: DataFrame, limits: AgeLimits = AgeLimits()) -> DataFrame:
    """Parse messages and apply validation stages 1 to 5, which need no reference data."""
    route = route_by_age(limits)
    rule_violations = [field.breaks_rule for field in FIELDS if field.rule]
    failure_conditions = {
        NOT_AN_OBJECT: "shape != 'object'",
        INCOMPLETE: "absent_fields != ''",
        OUT_OF_RANGE: " OR ".join([*rule_violations, "signal_strength_dbm IS NULL"]),
        UNREADABLE: " OR ".join(field.is_unusable for field in FIELDS),
        UNTIMELY: f"{route} != 'accepted'",
    }
    age_seconds = f"bigint(bround(CAST({_AGE_MICROS} AS decimal(20, 0)) / 1000000))"
    reasons = [
        (IS_VALID, "NULL"),
        ("shape = 'invalid'", "'invalid json'"),
        ("shape = 'other'", "'payload is not an object'"),
        (f"stage = {INCOMPLETE}", "'missing fields: ' || absent_fields"),
        *_field_error_rules(),
        (f"{route} = 'future'", "'timestamp is in the future'"),
    ]
    stage = case_when(
        (condition, str(stage)) for stage, condition in failure_conditions.items()
    )
    validated = with_columns_no_pushdown(
        with_columns_no_pushdown(parse(messages), stage=stage),
        error_class=case_when(
            (f"stage = {n}", quoted(c)) for n, c in _ERROR_CLASS.items()
        ),
        error_reason=case_when(
            reasons, f"'timestamp too old (' || {age_seconds} || 's)'"
        ),
    )
    return validated.drop("shape", "absent_fields")


def _field_error_rules() -> list[tuple[str, str]]:
    error_rules = []
    for field in FIELDS:
        if field.rule:
            error_rules.append((field.breaks_rule, quoted(field.complaint)))
        error_rules.append((field.is_unusable, quoted(f"invalid {field.member}")))
    return error_rules


def validate_topology(
    events: DataFrame, cells: DataFrame, sites: DataFrame
) -> DataFrame:
    """Apply stage 6 (referential integrity) to the result of :func:`validate_events`."""
    if events.isStreaming or (fits_broadcast(cells) and fits_broadcast(sites)):
        flagged = _flag_known_cells_and_sites(
            events, cells, sites, spread_by="msg_offset"
        )
    else:
        # The topology is too large to broadcast. To limit the shuffle, look up only the distinct
        # keys and join only the unknown ones back to the events.
        join_keys = ["cell_id", "site_id"]
        distinct_keys = events.filter(IS_VALID).select(*join_keys).distinct()
        distinct_keys = _flag_known_cells_and_sites(
            distinct_keys, cells, sites, spread_by=", ".join(join_keys)
        )
        unknown_keys = stage_to_parquet(
            distinct_keys.filter("NOT (_cell_known AND _site_known)")
        )
        flagged = join_sparse_dimension(
            events, unknown_keys, join_keys, spread_by="msg_offset"
        )
    is_unknown = f"{IS_VALID} AND NOT (_cell_known AND _site_known)"
    reason = "IF(_cell_known, 'unknown site_id: ' || site_id, 'unknown cell_id: ' || cell_id)"
    validated = extend(
        flagged,
        stage=f"IF({is_unknown}, {UNKNOWN_PLACE}, stage)",
        error_class=f"IF({is_unknown}, {quoted(_ERROR_CLASS[UNKNOWN_PLACE])}, error_class)",
        error_reason=f"IF({is_unknown}, {reason}, error_reason)",
    )
    return validated.drop("_cell_known", "_site_known")


def _flag_known_cells_and_sites(
    df: DataFrame, cells: DataFrame, sites: DataFrame, spread_by: str
) -> DataFrame:
    flagged = flag_known_keys(df, cells, ["cell_id"], "_cell_known", spread_by)
    return flag_known_keys(flagged, sites, ["site_id"], "_site_known", spread_by)


def validate(
    messages: DataFrame,
    cells: DataFrame,
    sites: DataFrame,
    limits: AgeLimits = AgeLimits(),
) -> DataFrame:
    """Add typed fields and validation results to every message, in batch or streaming mode."""
    return validate_topology(validate_events(messages, limits), cells, sites)


def drop_valid_payloads(validated: DataFrame) -> DataFrame:
    """Drop message keys and null out valid payloads before persisting; only rejects need raw bytes."""
    return extend(validated, msg_value=f"IF({IS_REJECTED}, msg_value, NULL)").drop(
        "msg_key"
    )
