"""Tests for message parsing and validation. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from mastwatch.operators import duplicates, quality, validation
from mastwatch.schemas import MEASUREMENT
from mastwatch.settings import AgeLimits
from tests.support import (
    NOW,
    at,
    cell,
    make_event,
    make_df,
    make_measurement,
    message,
    pairs,
    rows,
    site,
)

FUZZ_BYTES = b"{}[]\",:'\\/*#-+.0e1 \t\n\x00\x0c\x7f\xc3\xff"

VALID = (None, None, None)
INVALID_JSON_ERROR = (1, "schema_fail", "invalid json")
NON_OBJECT_PAYLOAD_ERROR = (1, "schema_fail", "payload is not an object")
PERCENTAGE_RANGE_ERROR = (3, "range_fail", "percentage must be between 0 and 100")
SIGNAL_RANGE_ERROR = (3, "range_fail", "signal_strength_dbm must be between -140 and 0")
NEGATIVE_METRIC_ERROR = (3, "range_fail", "metric must be >= 0")
FUTURE_TIMESTAMP_ERROR = (5, "range_fail", "timestamp is in the future")


def unreadable(field: str) -> tuple:
    return 4, "schema_fail", f"invalid {field}"


def too_old(seconds: int) -> tuple:
    return 5, "range_fail", f"timestamp too old ({seconds}s)"


def build_event_with_raw_field(field: str, json_text: str) -> bytes:
    """Serialize an event with ``json_text`` inserted verbatim as the value of ``field``."""
    return json.dumps(make_event(**{field: "?"})).replace('"?"', json_text).encode()


VALIDATION_CASES = {
    "plain": (make_event(), VALID),
    "extra members": (
        make_event(firmware={"cell_id": None}, Region=5, _unparsed="x"),
        VALID,
    ),
    "line breaks": (
        b"\n " + json.dumps(make_event(), indent=2).encode() + b"\r\n",
        VALID,
    ),
    "no value": (None, NON_OBJECT_PAYLOAD_ERROR),
    "json null": (b"null", NON_OBJECT_PAYLOAD_ERROR),
    "number": (417, NON_OBJECT_PAYLOAD_ERROR),
    "string": ("ping", NON_OBJECT_PAYLOAD_ERROR),
    "empty string": ("", NON_OBJECT_PAYLOAD_ERROR),
    "empty array": ([], NON_OBJECT_PAYLOAD_ERROR),
    "array of events": ([make_event()], NON_OBJECT_PAYLOAD_ERROR),
    "no bytes": (b"", INVALID_JSON_ERROR),
    "prose": (b"not-json", INVALID_JSON_ERROR),
    "cut": (json.dumps(make_event()).encode()[:-1], INVALID_JSON_ERROR),
    "single quotes": (str(make_event()).encode(), INVALID_JSON_ERROR),
    "bad utf-8": (
        json.dumps(make_event()).encode().replace(b"North", b"N\xffrth"),
        INVALID_JSON_ERROR,
    ),
    "raw tab": (build_event_with_raw_field("region", '"a\tb"'), INVALID_JSON_ERROR),
    "broken extra member": (
        build_event_with_raw_field("note", "[1,}"),
        INVALID_JSON_ERROR,
    ),
    "absent": (
        make_event(without=["cell_id"]),
        (2, "missing_field", "missing fields: cell_id"),
    ),
    "absent and null before range": (
        make_event(without=["network_status"], site_id=None, latency_ms=-1),
        (2, "missing_field", "missing fields: site_id, network_status"),
    ),
    "lower bounds": (
        make_event(
            active_users=0, latency_ms=-0.0, packet_loss_pct=0, signal_strength_dbm=-140
        ),
        VALID,
    ),
    "upper bounds": (
        make_event(cpu_usage_pct=100, memory_usage_pct=100, signal_strength_dbm=0),
        VALID,
    ),
    "negative latency": (make_event(latency_ms=-12), NEGATIVE_METRIC_ERROR),
    "negative throughput": (make_event(throughput_mbps=-1e-9), NEGATIVE_METRIC_ERROR),
    "negative users": (
        make_event(active_users=-1),
        (3, "range_fail", "active_users must be >= 0"),
    ),
    "loss": (make_event(packet_loss_pct=140), PERCENTAGE_RANGE_ERROR),
    "cpu": (make_event(cpu_usage_pct=100.00001), PERCENTAGE_RANGE_ERROR),
    "memory": (make_event(memory_usage_pct=-0.1), PERCENTAGE_RANGE_ERROR),
    "weak signal": (make_event(signal_strength_dbm=-140.1), SIGNAL_RANGE_ERROR),
    "strong signal": (make_event(signal_strength_dbm=0.1), SIGNAL_RANGE_ERROR),
    "technology": (
        make_event(technology="5g"),
        (3, "range_fail", "technology must be 4G or 5G"),
    ),
    "empty technology": (
        make_event(technology=""),
        (3, "range_fail", "technology must be 4G or 5G"),
    ),
    "status": (
        make_event(network_status="UP "),
        (3, "range_fail", "network_status must be UP or DOWN"),
    ),
    "unreadable signal": (
        make_event(signal_strength_dbm="weak"),
        (3, "range_fail", "invalid signal_strength_dbm"),
    ),
    "class and reason from different fields": (
        make_event(region="", cpu_usage_pct=250),
        (3, "range_fail", "invalid region"),
    ),
    "technology as a number": (make_event(technology=5), unreadable("technology")),
    "id as a number": (make_event(cell_id=4711), unreadable("cell_id")),
    "id of digits": (make_event(cell_id="4711"), VALID),
    "region as a boolean": (make_event(region=True), unreadable("region")),
    "region as an object": (make_event(region={"a": 1}), unreadable("region")),
    "region as a huge number": (
        build_event_with_raw_field("region", "1e999"),
        unreadable("region"),
    ),
    "region that looks like json": (make_event(region='{"a": 1}'), VALID),
    "numbers as strings": (make_event(active_users="12", latency_ms="1.5e1"), VALID),
    "whole users": (make_event(active_users=12.0), VALID),
    "fractional users": (make_event(active_users=1.5), unreadable("active_users")),
    "too many users": (make_event(active_users=2**31), unreadable("active_users")),
    "boolean metric": (make_event(latency_ms=True), unreadable("latency_ms")),
    "infinite metric": (make_event(latency_ms="Infinity"), unreadable("latency_ms")),
    "not a number": (make_event(latency_ms="NaN"), unreadable("latency_ms")),
    "overflowing metric": (
        build_event_with_raw_field("latency_ms", "1e999"),
        unreadable("latency_ms"),
    ),
    "suffixed metric": (make_event(latency_ms="12d"), unreadable("latency_ms")),
    "hexadecimal metric": (make_event(latency_ms="0x1p3"), unreadable("latency_ms")),
    "just ahead": (make_event(at(minutes=5)), VALID),
    "too far ahead": (make_event(at(300.000001)), FUTURE_TIMESTAMP_ERROR),
    "hours ahead": (make_event(at(hours=6)), FUTURE_TIMESTAMP_ERROR),
    "just young enough": (make_event(at(hours=-7)), VALID),
    "just too old": (make_event(at(-25_200.000001)), too_old(25_200)),
    "half down to even": (make_event(at(-25_200.5)), too_old(25_200)),
    "half up to even": (make_event(at(-25_201.5)), too_old(25_202)),
    "unknown cell": (
        make_event(cell_id="c1", site_id="?"),
        (6, "schema_fail", "unknown cell_id: c1"),
    ),
    "unknown site": (
        make_event(site_id="S1 "),
        (6, "schema_fail", "unknown site_id: S1 "),
    ),
    "time before place": (
        make_event(at(hours=1), cell_id="C9"),
        FUTURE_TIMESTAMP_ERROR,
    ),
}

TIMESTAMP_CASES = {
    "2025-06-03T22:30:00Z": NOW,
    "2025-06-03 22:30:00": NOW,
    "2025-06-03T13:00:00-09:30": NOW,
    "2025-06-04T22:29:00+23:59": NOW,
    "2025-06-03T22:30:00.1234569+00:00": NOW + timedelta(microseconds=123_456),
    "0001-01-01T00:00:00Z": datetime.min.replace(tzinfo=timezone.utc),
    1748989800: NOW,
    1748989800.25: at(0.25),
    -1: datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    "1748989800": None,
    1e12: None,
    1e300: None,
    True: None,
    "2025": None,
    "22:30:00": None,
    "2025-06-03": None,
    "2025-06-03T22:30": None,
    "2025-02-30T10:00:00Z": None,
    "2025-06-03T24:00:00Z": None,
    "2025-06-03T22:30:60Z": None,
    "0000-06-03T22:30:00Z": None,
    "2025-06-03T22:30:00Z\n": None,
    "2025-06-03T22:30:00 UTC": None,
    "2025-06-03T22:30:00+24:00": None,
}


def run_validation(spark, message_rows: list[dict], limits=AgeLimits()):
    cells_df = make_df(spark, "cells", [cell(), cell("4711")])
    sites_df = make_df(spark, "sites", [site()])
    return validation.validate(
        make_df(spark, "metric_messages", message_rows), cells_df, sites_df, limits
    )


@pytest.fixture(scope="module")
def judged(spark):
    return run_validation(
        spark,
        [
            message(i, payload)
            for i, (payload, _) in enumerate(VALIDATION_CASES.values())
        ],
    )


@pytest.fixture(scope="module")
def verdicts(judged):
    results_by_offset = pairs(
        judged, "msg_offset", "stage", "error_class", "error_reason"
    )
    return {
        case: results_by_offset[offset] for offset, case in enumerate(VALIDATION_CASES)
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_validation_returns_expected_result(verdicts, case):
    assert verdicts[case] == VALIDATION_CASES[case][1]


def test_timestamps_are_parsed_strictly(spark):
    messages_df = make_df(
        spark,
        "metric_messages",
        [message(i, make_event(t)) for i, t in enumerate(TIMESTAMP_CASES)],
    )
    ts_by_offset = pairs(validation.parse(messages_df), "msg_offset", "event_ts")
    assert {
        raw_ts: ts_by_offset[i] for i, raw_ts in enumerate(TIMESTAMP_CASES)
    } == TIMESTAMP_CASES


def test_malformed_or_non_object_payloads_parse_to_null_fields(spark):
    payloads = [json.dumps(make_event()).encode()[:-1], [make_event()], None]
    messages_df = make_df(
        spark,
        "metric_messages",
        [message(i, payload) for i, payload in enumerate(payloads)],
    )
    assert (
        rows(validation.parse(messages_df).select(*MEASUREMENT))
        == [dict.fromkeys(MEASUREMENT)] * 3
    )


def test_parse_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    valid_payload = json.dumps(make_event(note=["é", {"x": None}])).encode()
    expected, message_rows = {}, []
    for offset in range(6_000):
        fuzzed_payload = bytearray(valid_payload)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(fuzzed_payload))
            fuzzed_payload[pos : pos + rng.randrange(2)] = rng.sample(
                FUZZ_BYTES, rng.randrange(2)
            )
        try:
            event = json.loads(fuzzed_payload.decode())
        except ValueError as error:
            if "Extra data" in str(error):
                continue
            expected[offset] = ("invalid", None, None)
        else:
            region, latency = event.get("region"), event.get("latency_ms")
            expected[offset] = ("object", region, latency)
        message_rows.append(message(offset, bytes(fuzzed_payload)))
    parsed_df = validation.parse(make_df(spark, "metric_messages", message_rows))
    assert pairs(parsed_df, "msg_offset", "shape", "region", "latency_ms") == expected


def test_age_limits_are_configurable(spark):
    message_rows = [
        message(0, make_event(at(minutes=-2))),
        message(1, make_event(at(minutes=30))),
    ]
    limits = AgeLimits(max_ahead=timedelta(hours=1), max_age=timedelta(minutes=1))
    assert pairs(
        run_validation(spark, message_rows, limits), "msg_offset", "stage"
    ) == {0: 5, 1: None}


def test_deduplication_keeps_first_valid_arrival(spark, either_join):
    equivalent_ts = "2025-06-04T00:30:00+02:00"
    message_rows = [
        message(0, make_event(latency_ms=-1), at(0)),
        message(1, make_event(latency_ms=1), at(1), partition=1),
        message(2, make_event(equivalent_ts, latency_ms=2), at(1)),
        message(2, make_event(equivalent_ts, latency_ms=2), at(1)),
        message(3, make_event(latency_ms=3), at(1)),
        message(4, make_event(at(-10)), at(2)),
    ]
    validated_df = run_validation(spark, message_rows)
    stored_df = make_df(spark, "cell_metrics", [make_measurement(at(-10))])
    first_arrival_offsets = pairs(
        duplicates.deduplicate_by_first_arrival(validated_df), "event_ts", "msg_offset"
    )
    assert first_arrival_offsets == {NOW: 2, at(-10): 4}
    outcomes_df = duplicates.classify_deliveries(validated_df, stored_df)
    assert pairs(outcomes_df, "msg_offset", "deliveries", "outcome") == {
        1: (1, "repeat"),
        2: (2, "first"),
        3: (1, "repeat"),
        4: (1, "stored"),
    }
    assert tuple(quality.message_counts(validated_df, stored_df).first()) == (
        6,
        5,
        1,
        4,
        0,
        0,
        1,
    )
    assert (
        tuple(quality.message_counts(run_validation(spark, []), stored_df).first())
        == (0,) * 7
    )
