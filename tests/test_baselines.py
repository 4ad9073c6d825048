from __future__ import annotations

import pytest

from mastwatch.operators import features
from mastwatch.operators.frames import extend
from mastwatch.sources.warehouse import open_warehouse


@pytest.fixture
def history(spark, small_tables):
    return open_warehouse(spark, small_tables).read_all(
        "cell_metrics", "cells", "incidents"
    )


def test_single_scan_matches_separate_cell_and_network_baselines(history):
    metrics, cells, incidents = history
    metrics = extend(metrics, cpu_usage_pct="0.1D", latency_ms="1E6 + latency_ms")

    baselines, fallback = features.compute_baselines_with_fallback(
        metrics, cells, incidents
    )

    expected_fallback = features.compute_network_baseline(
        features.get_known_cell_readings(metrics, cells)
    )
    assert fallback == pytest.approx(expected_fallback, rel=1e-9)
    expected = sorted(
        features.compute_normal_baselines(metrics, cells, incidents).collect()
    )
    actual = sorted(baselines.collect())
    assert [row.cell_id for row in actual] == [row.cell_id for row in expected]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-9) for row in expected
    ]


def test_empty_input_returns_no_baselines_and_null_fallback(history):
    metrics, cells, incidents = history

    baselines, fallback = features.compute_baselines_with_fallback(
        metrics.filter("false"), cells, incidents
    )

    assert baselines.isEmpty()
    assert fallback == {"samples": 0, **dict.fromkeys(features.BASELINE_AGGREGATES)}
    assert fallback == features.compute_network_baseline(metrics.filter("false"))
