"""Approximate aggregates using mergeable, bounded-size sketches, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators.frames import aggregate_by
from mastwatch.operators.rollups import with_day, with_hour
from mastwatch.schemas import HOURLY_KEY

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
_DISTINCT_PRECISION = 14


def approx_quantile(value_col: str, quantile: float, rank_error: float) -> str:
    """Build a quantile aggregate accurate to ``rank_error``, with a margin for merging sketches."""
    return f"approx_percentile({value_col}, {quantile}D, {round(5 / rank_error)})"


def hourly_cell_p95(measurements: DataFrame, rank_error: float = 0.01) -> DataFrame:
    return _latency_p95(with_hour(measurements), HOURLY_KEY, rank_error)


def daily_region_p95(measurements: DataFrame, rank_error: float = 0.005) -> DataFrame:
    return _latency_p95(
        with_day(measurements), ["region", "technology", "day_ts"], rank_error
    )


def _latency_p95(df: DataFrame, keys: list[str], rank_error: float) -> DataFrame:
    p95 = approx_quantile("latency_ms", 0.95, rank_error)
    return aggregate_by(df, keys, sample_count="count(*)", p95_latency_ms=p95)


def active_cell_sketches(measurements: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of reporting cells per region and hour."""
    return aggregate_by(
        with_hour(measurements),
        ["region", "hour_ts"],
        sample_count="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(cell_id), {_DISTINCT_PRECISION})",
    )


def active_cells_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and daily active cells per region, merging hourly sketches for each day."""
    hourly = sketches.selectExpr(
        "'hour' AS grain",
        "hour_ts AS period_start",
        "region",
        "sample_count",
        "hll_sketch_estimate(sketch) AS active_cells",
    )
    daily = aggregate_by(
        sketches,
        [
            "'day' AS grain",
            f"{times.floor_to('hour_ts', times.DAY)} AS period_start",
            "region",
        ],
        sample_count="sum(sample_count)",
        active_cells="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return hourly.unionByName(daily)
