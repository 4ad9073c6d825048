"""Tests that the approximate entry points stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from mastwatch.operators import sketches
from mastwatch.plans import definitions
from mastwatch.plans.analytics import rollups
from mastwatch.plans.detection.evaluation import approx_score_cutoff
from tests.support import query, rows

NORMAL_SCORES = f"({definitions.sql_for('labelled_scores')}) WHERE NOT in_incident"


@pytest.mark.parametrize(
    "estimate, keys, value, source, lowest, highest",
    [
        (
            rollups.approx_hourly_p95,
            "cell_id, date_trunc('hour', event_ts)",
            "latency_ms",
            "cell_metrics",
            0.94,
            0.96,
        ),
        (
            rollups.approx_region_latency_p95,
            "region, technology, event_ts::DATE",
            "latency_ms",
            "cell_metrics",
            0.945,
            0.955,
        ),
        (
            approx_score_cutoff,
            "model_version",
            "anomaly_score",
            NORMAL_SCORES,
            0.019,
            0.021,
        ),
    ],
    ids=["cell hours", "region days", "score cutoff"],
)
def test_rank_error(
    spark, duck, tables, estimate, keys, value, source, lowest, highest
):
    groups = query(
        duck, f"SELECT {keys}, list_sort(list({value})) FROM {source} GROUP BY ALL"
    )
    values_by_key = {
        tuple(key): values for *key, values in (row.values() for row in groups)
    }
    estimates = rows(estimate(spark, tables))
    assert len(estimates) == len(values_by_key)
    for *key, size, approx_value in (row.values() for row in estimates):
        values = values_by_key[tuple(key)]
        min_rank = max(math.floor(lowest * size), 1)
        max_rank = min(math.ceil(highest * size) + 1, size)
        assert (
            size == len(values)
            and values[min_rank - 1] <= approx_value <= values[max_rank - 1]
        )


def test_approx_active_cells_is_within_tolerance(spark, duck, tables):
    exact = query(
        duck,
        """
        SELECT grain, date_trunc(grain, event_ts), region, count(*), count(DISTINCT cell_id)
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM cell_metrics)
        GROUP BY ALL
        """,
    )
    expected, actual = (
        {
            tuple(key): cell_count
            for *key, cell_count in (row.values() for row in result)
        }
        for result in (exact, rows(rollups.approx_active_cells(spark, tables)))
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_sketches_stay_small_and_count_distinct_cells_per_day(spark):
    measurements = spark.range(400_000).selectExpr(
        "'North' AS region",
        "string(id % 150000) AS cell_id",
        "timestamp_seconds(id DIV 100000 * 3600) AS event_ts",
    )
    hourly = sketches.active_cell_sketches(measurements)
    assert hourly.selectExpr("max(length(sketch))").first()[0] < 17_000
    for row in rows(sketches.active_cells_by_period(hourly)):
        exact = {"hour": 100_000, "day": 150_000}[row["grain"]]
        assert row["active_cells"] == pytest.approx(exact, rel=0.03)
