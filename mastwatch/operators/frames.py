"""DataFrame helpers for SQL expressions, size estimation and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_GROUP_BYTES = 128 * 2**20


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_columns_no_pushdown(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    reparse a message for every field tested. Filters on a generator's output are not pushed down.
    Each call also gets its own generated method, keeping methods small enough to compile.
    """
    struct_fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def aggregate_by(
    df: DataFrame, keys: Iterable[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by ``keys``, which may be aliased expressions, and compute the aggregates."""
    grouped = df.groupBy(*map(F.expr, keys))
    return grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_low_scan_parallelism(df: DataFrame) -> bool:
    """Return whether the input files are too few and too small for the scan to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        estimate_size_bytes(df) < parallelism * _ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) < parallelism
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of expensive work, but only if scan parallelism is low."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys) if has_low_scan_parallelism(df) else df
