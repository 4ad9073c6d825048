"""Exact, linearly interpolated percentiles, including for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_dimension
from mastwatch.session import stage_to_parquet

_SKETCH_ACCURACY = 20_000
_BRACKET_MARGIN = 10 / _SKETCH_ACCURACY


def percentile_of_sorted(array_expr: str, quantile: float) -> str:
    """Build a SQL expression for the percentile of a sorted array; null if the array is empty."""
    position = f"((size({array_expr}) - 1) * {quantile}D)"
    lower, upper = (
        f"get({array_expr}, int({round_func}({position})))"
        for round_func in ("floor", "ceil")
    )
    return _interpolate(position, lower, upper)


def _interpolate(position: str, lower: str, upper: str) -> str:
    interpolated = f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
    return f"IF({lower} = {upper}, {lower}, {interpolated})"


def bracketed_percentile(
    df: DataFrame, keys: list[str], value_col: str, quantile: float, output_col: str
) -> DataFrame:
    """Compute the exact percentile of ``value_col`` per key as ``output_col``.

    The first pass brackets the percentile using a quantile sketch, with a margin of ten times the
    sketch's rank error. The second pass only counts the values on either side of the bracket, so
    just the distinct values inside it, about 0.1% of the group, need to be sorted together.
    """
    low = max(quantile - _BRACKET_MARGIN, 0)
    high = min(quantile + _BRACKET_MARGIN, 1)
    bracket_expr = (
        f"approx_percentile({value_col}, array({low}D, {high}D), {_SKETCH_ACCURACY})"
    )
    bracketed = join_dimension(
        df, stage_to_parquet(aggregate_by(df, keys, bracket=bracket_expr)), keys
    )
    histogram = aggregate_by(
        bracketed,
        [
            *keys,
            f"{value_col} < bracket[0] AS below",
            f"IF({value_col} BETWEEN bracket[0] AND bracket[1], {value_col}, NULL) AS inside",
        ],
        size="count(*)",
        smallest=f"min({value_col})",
        largest=f"max({value_col})",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    ranked = extend(
        histogram,
        nearest="IF(below, largest, smallest)",
        reached=f"sum(size) OVER ({partition_clause} ORDER BY smallest)",
        position=f"(sum(size) OVER ({partition_clause}) - 1) * {quantile}D",
    )
    bounds = aggregate_by(
        ranked,
        [*keys, "position"],
        lower="min(nearest) FILTER (WHERE reached > floor(position))",
        upper="min(nearest) FILTER (WHERE reached > ceil(position))",
    )
    return bounds.selectExpr(
        *keys, f"{_interpolate('position', 'lower', 'upper')} AS {output_col}"
    )
