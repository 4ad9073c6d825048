"""Boundary tests for the outage, severity, root cause and evidence rules."""

from __future__ import annotations

import random

from mastwatch.functions import rules
from mastwatch.functions.text import format_fixed_point
from mastwatch.operators import alerts, detection, explanations
from mastwatch.schemas import MEASUREMENT, to_ddl
from tests.support import HEALTHY_MEASUREMENT, NOW, make_df, rows

SCHEMA = f"nth int, {to_ddl(MEASUREMENT)}, max_capacity_users int"
CONGESTED_METRICS = {"active_users": 600, "throughput_mbps": 149.9, "latency_ms": 50.0}


def build_scenarios_df(spark, overrides: list[dict]):
    defaults = {**HEALTHY_MEASUREMENT, "event_ts": NOW, "max_capacity_users": 800}
    return make_df(
        spark,
        SCHEMA,
        [{"nth": i, **defaults, **fields} for i, fields in enumerate(overrides)],
    )


def column(df, name: str) -> list:
    return [row[name] for row in rows(df.orderBy("nth"))]


def baselines(spark, throughput: float):
    baseline_rows = [{"cell_id": "C1", "mean_throughput_mbps": throughput}]
    return make_df(spark, "cell_id string, mean_throughput_mbps double", baseline_rows)


def test_outages_override_the_model(spark):
    cases = [
        ({}, False),
        ({"network_status": "DOWN"}, True),
        ({"throughput_mbps": 0.999}, True),
        ({"throughput_mbps": 1.0}, False),
        ({"throughput_mbps": None}, False),
        ({"packet_loss_pct": 50.0}, False),
        ({"packet_loss_pct": 50.001}, True),
    ]
    measurements = build_scenarios_df(spark, [c for c, _ in cases])
    forced = [f for _, f in cases]
    for model_score in (0.1, -0.4):
        scored = measurements.selectExpr(
            "*", f"{model_score}D AS anomaly_score", "false AS is_anomaly"
        )
        result = detection.apply_outage_override(scored)
        assert column(result, "forced") == column(result, "is_anomaly") == forced
        expected = [min(model_score, -0.25) if f else model_score for f in forced]
        assert column(result, "anomaly_score") == expected


def test_severity_thresholds(spark):
    cases = [
        ({"network_status": "DOWN"}, "CRITICAL"),
        ({"throughput_mbps": 0.2}, "CRITICAL"),
        ({"throughput_mbps": None}, "CRITICAL"),
        ({"packet_loss_pct": 50.0}, "CRITICAL"),
        ({"packet_loss_pct": 10.0, "latency_ms": 150.0}, "HIGH"),
        ({"packet_loss_pct": 49.9, "latency_ms": 149.9}, "MEDIUM"),
        ({"packet_loss_pct": 9.9, "latency_ms": 900.0}, "MEDIUM"),
        ({"packet_loss_pct": 3.0}, "MEDIUM"),
        ({"latency_ms": 80.0}, "MEDIUM"),
        ({"packet_loss_pct": 2.9, "latency_ms": 79.9, "throughput_mbps": 1.0}, "LOW"),
    ]
    measurements = build_scenarios_df(spark, [c for c, _ in cases])
    expected = [s for _, s in cases]
    result = alerts.with_severity(measurements)
    assert column(result, "severity") == expected
    assert column(result, "needs_ticket") == [
        severity in ("HIGH", "CRITICAL") for severity in expected
    ]
    non_anomalous = measurements.selectExpr(
        "nth", f"{rules.severity(is_anomaly='false')} AS severity"
    )
    assert set(column(non_anomalous, "severity")) == {None}


def test_cause_rules_apply_in_priority_order(spark, either_join):
    overloaded = {"cpu_usage_pct": 80.0, "memory_usage_pct": 70.0}
    interference = {"signal_strength_dbm": -100.0, "packet_loss_pct": 3.0}
    cases = [
        (
            {
                **CONGESTED_METRICS,
                **interference,
                **overloaded,
                "packet_loss_pct": 50.0,
            },
            "OUTAGE",
        ),
        ({**CONGESTED_METRICS, **interference, **overloaded}, "HARDWARE"),
        (
            {
                **CONGESTED_METRICS,
                **interference,
                **overloaded,
                "memory_usage_pct": 69.9,
            },
            "INTERFERENCE",
        ),
        (
            {**CONGESTED_METRICS, **interference, "signal_strength_dbm": -99.9},
            "CONGESTION",
        ),
        ({**CONGESTED_METRICS, "active_users": 599}, "MULTIVARIATE_ANOMALY"),
        ({**CONGESTED_METRICS, "throughput_mbps": 150.0}, "MULTIVARIATE_ANOMALY"),
        ({**CONGESTED_METRICS, "latency_ms": 49.9}, "MULTIVARIATE_ANOMALY"),
        ({**CONGESTED_METRICS, "cell_id": "no baseline"}, "MULTIVARIATE_ANOMALY"),
    ]
    measurements = build_scenarios_df(spark, [c for c, _ in cases])
    diagnosed = explanations.diagnose(measurements, baselines(spark, 200.0))
    assert column(diagnosed, "possible_cause") == [cause for _, cause in cases]


def test_congestion_requires_a_baseline(spark):
    for baselines_df in (None, baselines(spark, 0.0)):
        (row,) = rows(
            explanations.diagnose(
                build_scenarios_df(spark, [CONGESTED_METRICS]), baselines_df
            )
        )
        assert row["possible_cause"] == "MULTIVARIATE_ANOMALY"
        assert row["baseline_throughput"] == 149.9


def test_evidence_and_actions(spark):
    overrides = [
        {"network_status": "DOWN", "throughput_mbps": 0.25, "packet_loss_pct": 88.0},
        {"cpu_usage_pct": 92.0, "memory_usage_pct": 88.35, "latency_ms": 1234.56},
        {"signal_strength_dbm": -110.0, "packet_loss_pct": 4.0},
        {**CONGESTED_METRICS, "active_users": 1300},
        {"signal_strength_dbm": 0.0},
    ]
    explained = explanations.explain(
        build_scenarios_df(spark, overrides), baselines(spark, 200.04)
    )
    assert column(explained, "evidence") == [
        ["network_status=DOWN", "throughput=0.2 Mbps", "packet_loss=88.0%"],
        ["cpu=92.0%", "memory=88.3%", "throughput=150.5 Mbps", "latency=1234.6 ms"],
        ["signal=-110.0 dBm", "packet_loss=4.0%", "throughput=150.5 Mbps"],
        [
            "active_users=1300 (utilization=162%)",
            "throughput=149.9 Mbps (baseline ~200.0)",
            "latency=50.0 ms",
            "packet_loss=0.5%",
        ],
        [
            "latency=25.2 ms",
            "packet_loss=0.5%",
            "throughput=150.5 Mbps",
            "active_users=120",
            "signal=-80.0 dBm",
        ],
    ]
    actions = column(explained, "recommended_action")
    assert len(set(actions)) == 5 and "capacity" in actions[3]
    assert set(column(explained, "source")) == {"rules"}


def test_fixed_point_formatting_rounds_the_exact_binary_value(spark):
    rng = random.Random(1)
    values = [n / 200 for n in range(-4_000, 4_000)] + [
        rng.uniform(0, 1e9) for _ in range(2_000)
    ]
    numbers = make_df(spark, "value double", [{"value": value} for value in values])
    formatted = numbers.selectExpr(
        "value", format_fixed_point("value", 1), format_fixed_point("value", 0)
    )
    for value, one_decimal, no_decimals in formatted.collect():
        assert (one_decimal, no_decimals) == (f"{value:.1f}", f"{value:.0f}")
