"""Measurement history, partitioned by cell once and shared by models for training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators import features
from mastwatch.operators.cell_sizes import apply_with_skew_split, has_small_cells
from mastwatch.operators.frames import extend
from mastwatch.operators.incidents import with_incident_flag
from mastwatch.operators.joins import union_by_name
from mastwatch.operators.timeline import with_previous
from mastwatch.operators.topology import with_capacity
from mastwatch.session import stage_to_parquet

_SHARED_COLUMNS = [*features.READING_COLUMNS, "max_capacity_users", "has_baseline"]


@dataclass(frozen=True)
class History:
    """Staged output of :func:`build_history`. Reading any cutoff in ``ends`` needs no shuffle."""

    rows: DataFrame
    ends: Sequence[datetime | None]

    def training_set(self, cutoff: datetime | None) -> DataFrame:
        """Return ``features.training_set`` for the measurements before ``cutoff``."""
        lag_exprs = (
            f"IF(resumes, normal_{name}, {name}) AS {name}"
            for name in features.LAG_COLUMNS
        )
        return self.rows.filter(_is_training_row(cutoff)).selectExpr(
            *_SHARED_COLUMNS, *lag_exprs, *self._based(cutoff)
        )

    def scoring_set(self, cutoff: datetime | None) -> DataFrame:
        """Return all ``features.sequenced_rows`` with the training baselines for ``cutoff``."""
        scoring_rows = self.rows.filter("is_scored")
        return scoring_rows.selectExpr(
            *_SHARED_COLUMNS, *features.LAG_COLUMNS, *self._based(cutoff)
        )

    def _based(self, cutoff: datetime | None) -> list[str]:
        return [
            f"{name}_{self.ends.index(cutoff)} AS {name}"
            for name in features.BASELINE_AGGREGATES
        ]


def build_history(
    measurements: DataFrame,
    cells: DataFrame,
    incidents: DataFrame,
    cutoffs: Sequence[datetime | None],
) -> History:
    """Stage training and scoring data for each exclusive training cutoff; ``None`` means no cutoff.

    Rows of small cells are stored once for both uses. The previous normal row is the preceding
    row, except for the first row after an incident, which is flagged with ``resumes``. Rows of
    skewed cells are stored once for training and once for scoring, without baselines.
    """
    training_metrics = {
        f"{metric}_{index}": f"IF({_is_training_row(cutoff)}, {metric}, NULL)"
        for index, cutoff in enumerate(cutoffs)
        for metric in features.BASELINE_METRICS
    }
    baselines = {
        f"{name}_{index}": expr
        for index in range(len(cutoffs))
        for name, expr in features.baseline_windows(f"_{index}").items()
    }
    preceding_window = """OVER (PARTITION BY cell_id ORDER BY event_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    lag_struct = f"struct({', '.join(features.LAG_COLUMNS.values())})"
    normal_lags = {
        f"normal_{lag_column}": f"IF(resumes, last_normal.{metric}, NULL)"
        for lag_column, metric in features.LAG_COLUMNS.items()
    }
    output_columns = [
        *_SHARED_COLUMNS,
        *features.LAG_COLUMNS,
        "is_normal",
        "is_scored",
        "resumes",
        *normal_lags,
        *baselines,
    ]

    def build_history_rows(
        df: DataFrame, cells: DataFrame, incidents: DataFrame
    ) -> DataFrame:
        if not has_small_cells(df):
            normal_rows = features.training_rows(df, cells, incidents)
            combined = union_by_name(
                extend(normal_rows, is_normal="true", is_scored="false"),
                extend(
                    features.sequenced_rows(df, cells),
                    is_normal="false",
                    is_scored="true",
                ),
            )
            null_columns = dict.fromkeys([*normal_lags, *baselines], "double(NULL)")
            return extend(
                combined, has_baseline="false", resumes="false", **null_columns
            ).select(*output_columns)
        flagged = with_incident_flag(df.select(*features.READING_COLUMNS), incidents)
        lagged = extend(
            with_previous(flagged, resumes="in_incident", **features.LAG_COLUMNS),
            last_normal=f"last(IF(in_incident, NULL, {lag_struct}), true) {preceding_window}",
            is_normal="NOT in_incident",
        )
        enriched = extend(
            with_capacity(lagged, cells), has_baseline="true", is_scored="true"
        )
        return extend(
            extend(enriched, **training_metrics), **normal_lags, **baselines
        ).select(*output_columns)

    return History(
        stage_to_parquet(
            apply_with_skew_split(build_history_rows, measurements, cells, incidents)
        ),
        cutoffs,
    )


def _is_training_row(cutoff: datetime | None) -> str:
    return (
        f"is_normal AND event_ts < {times.timestamp_literal(cutoff)}"
        if cutoff
        else "is_normal"
    )
