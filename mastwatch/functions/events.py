"""Definitions, parsing and validation rules for the thirteen telemetry event fields."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from mastwatch.functions import documents, times
from mastwatch.functions.numbers import finite_or_default
from mastwatch.functions.text import is_in
from mastwatch.schemas import MEASUREMENT, NETWORK_STATUSES, TECHNOLOGIES


@dataclass(frozen=True)
class Field:
    """An event field. ``rule`` is a SQL predicate on ``{}``; ``complaint`` is its error message."""

    member: str
    rule: str | None = None
    complaint: str | None = None

    @property
    def column(self) -> str:
        return "event_ts" if self.member == "timestamp" else self.member

    @property
    def kind(self) -> str:
        return MEASUREMENT[self.column]

    @property
    def breaks_rule(self) -> str:
        return f"NOT ({self.rule.format(self.column)})"

    @property
    def is_unusable(self) -> str:
        empty_check = f" OR {self.column} = ''" if self.kind == "string" else ""
        return f"({self.column} IS NULL{empty_check})"


# Fields in event schema order, with their validation rules and error messages.
FIELDS = (
    Field("timestamp"),
    Field("site_id"),
    Field("cell_id"),
    Field("region"),
    Field("technology", is_in("{}", TECHNOLOGIES), "technology must be 4G or 5G"),
    Field("active_users", "{} >= 0", "active_users must be >= 0"),
    Field("throughput_mbps", "{} >= 0", "metric must be >= 0"),
    Field("latency_ms", "{} >= 0", "metric must be >= 0"),
    Field(
        "packet_loss_pct",
        "{} BETWEEN 0 AND 100",
        "percentage must be between 0 and 100",
    ),
    Field(
        "signal_strength_dbm",
        "{} BETWEEN -140 AND 0",
        "signal_strength_dbm must be between -140 and 0",
    ),
    Field(
        "cpu_usage_pct", "{} BETWEEN 0 AND 100", "percentage must be between 0 and 100"
    ),
    Field(
        "memory_usage_pct",
        "{} BETWEEN 0 AND 100",
        "percentage must be between 0 and 100",
    ),
    Field(
        "network_status",
        is_in("{}", NETWORK_STATUSES),
        "network_status must be UP or DOWN",
    ),
)

_NUMBER_PATTERN = r"r'^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z'"
_MAYBE_NON_STRING_PATTERN = (
    r"""r'^(?:[\[{]|(?:-?\d[\d.E-]*+|true|false|"-?Infinity")\z)'"""
)
_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_UTC_TIME_PATTERN = rf"r'{_LOCAL_TIME_PATTERN}(?:Z|\+00:00)\z'"
_NAIVE_TIME_PATTERN = rf"r'{_LOCAL_TIME_PATTERN}\z'"
_OFFSET_TIME_PATTERN = rf"r'{_LOCAL_TIME_PATTERN}[+-](?:[01]\d|2[0-3]):[0-5]\d\z'"


def parse_field(field: Field, parsed_fields: str, raw_json: str) -> str:
    """Parse a field as a string, timestamp or number; null if missing or of the wrong type.

    ``parsed_fields`` holds every value as a string, so 12 and "12" are indistinguishable.
    ``raw_json`` is reparsed only for such ambiguous values. :func:`cast_field` does the final cast.
    """
    value = f"{parsed_fields}.{field.member}"
    is_quoted = documents.is_string_field(raw_json, field.member)
    if field.kind == "string":
        is_string = f"{value} IS NULL OR {value} NOT RLIKE {_MAYBE_NON_STRING_PATTERN} OR {is_quoted}"
        return f"IF({is_string}, {value}, NULL)"
    if field.kind == "timestamp":
        return _parse_timestamp(value, is_quoted)
    return f"IF({value} RLIKE {_NUMBER_PATTERN}, try_cast({value} AS double), NULL)"


def cast_field(field: Field, value: str) -> str:
    """Cast the result of :func:`parse_field` to the column type; null if invalid or out of range."""
    if field.kind == "int":
        return f"IF({value} = rint({value}), try_cast({value} AS int), NULL)"
    if field.kind == "double":
        return finite_or_default(value)
    if field.kind == "timestamp":
        min_ts = times.timestamp_literal(datetime.min)
        max_ts = times.timestamp_literal(datetime.max)
        return f"IF({value} BETWEEN {min_ts} AND {max_ts}, {value}, NULL)"
    return value


def _parse_timestamp(value: str, is_quoted: str) -> str:
    """Parse ISO-8601 or epoch seconds. Offsets are applied manually, as casts reject any over 18h."""
    local_ts = f"try_cast(left({value}, length({value}) - 6) || 'Z' AS timestamp)"
    offset_sign = f"IF(substr({value}, -6, 1) = '-', -1, 1)"
    offset_minutes = f"(int(substr({value}, -5, 2)) * 60 + int(substr({value}, -2)))"
    return f"""
        CASE
            WHEN {value} IS NULL THEN NULL
            WHEN {value} RLIKE {_UTC_TIME_PATTERN} THEN try_cast({value} AS timestamp)
            WHEN {value} RLIKE {_NAIVE_TIME_PATTERN} THEN try_cast({value} || 'Z' AS timestamp)
            WHEN {value} RLIKE {_OFFSET_TIME_PATTERN}
                THEN timestamp_micros(unix_micros({local_ts}) - {offset_sign} * {offset_minutes} * 60000000L)
            WHEN {value} RLIKE {_NUMBER_PATTERN} AND NOT {is_quoted}
                THEN timestamp_micros(bigint(try_cast({value} AS decimal(18, 6)) * 1000000))
        END"""


def serialize_event() -> str:
    """Serialize a measurement as a normalized JSON event with exactly ``FIELDS``, in order."""
    struct_args = ", ".join(f"'{field.member}', {field.column}" for field in FIELDS)
    return documents.serialize_json(f"named_struct({struct_args})")


def message_key(*candidates: str) -> str:
    """Return the first non-null, non-empty candidate, defaulting to 'unknown'."""
    coalesce_args = ", ".join(f"nullif({candidate}, '')" for candidate in candidates)
    return f"coalesce({coalesce_args}, 'unknown')"
