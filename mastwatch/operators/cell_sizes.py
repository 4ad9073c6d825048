"""Run multi-step per-cell transformations in one shuffle, handling skewed cells separately.

Most cells are small enough for one task. Their windows and joins all partition by ``cell_id`` alone,
so their rows are shuffled once however many steps follow. Only skewed cells are bucketed by time
and salted, which costs a shuffle at every step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from mastwatch.functions.text import quoted
from mastwatch.operators.frames import estimate_size_bytes
from mastwatch.session import stage_to_parquet

MAX_CELL_ROWS = 100_000
MAX_CROWDED_CELLS = 10_000

# Stored in the ``cell_id`` column metadata so that it propagates through projections and joins.
_SMALL_CELLS_KEY = "mastwatch.small_cells"


def has_small_cells(df: DataFrame) -> bool:
    """Return whether :func:`apply_with_skew_split` marked each cell in ``df`` as fitting one task."""
    return df.schema["cell_id"].metadata.get(_SMALL_CELLS_KEY, False)


def apply_with_skew_split(
    transform: Callable[..., DataFrame], df: DataFrame, *lookups: DataFrame
) -> DataFrame:
    """Apply ``transform(df, *lookups)`` to small and skewed cells separately and union the results.

    ``transform`` must process each cell independently and preserve ``cell_id``. ``lookups`` are
    smaller tables keyed by cell; the skewed branch gets only its matching rows, which can usually be
    broadcast. Rows with a null ``cell_id`` are dropped. Nested calls from within ``transform`` do
    not split the rows again.
    """
    if _SMALL_CELLS_KEY in df.schema["cell_id"].metadata:
        return transform(df, *lookups)
    df = df.filter("cell_id IS NOT NULL")
    small_df, skewed_df = (
        df.withMetadata("cell_id", {_SMALL_CELLS_KEY: is_small})
        for is_small in (True, False)
    )
    skewed_cells = _find_skewed_cells(df)
    if not skewed_cells:
        result = transform(small_df, *lookups)
    elif len(skewed_cells) > MAX_CROWDED_CELLS:
        result = transform(skewed_df, *lookups)
    else:
        is_skewed = f"cell_id IN ({', '.join(map(quoted, skewed_cells))})"
        skewed_lookups = [
            stage_to_parquet(lookup.filter(is_skewed)) for lookup in lookups
        ]
        result = transform(small_df.filter(f"NOT {is_skewed}"), *lookups).unionByName(
            transform(skewed_df.filter(is_skewed), *skewed_lookups)
        )
    return result.withMetadata("cell_id", {})


def _find_skewed_cells(df: DataFrame) -> list[str]:
    """Return the ids of cells too large for one task, limited to ``MAX_CROWDED_CELLS + 1``."""
    if estimate_size_bytes(df) <= MAX_CELL_ROWS:
        return []
    skewed_cells = df.groupBy("cell_id").count().filter(f"count > {MAX_CELL_ROWS}")
    return sorted(
        skewed_cells.limit(MAX_CROWDED_CELLS + 1).toArrow()["cell_id"].to_pylist()
    )
