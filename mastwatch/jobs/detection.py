"""Jobs for anomaly model training, incremental scoring and evaluation of stored scores."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame

from mastwatch.functions import times
from mastwatch.operators import detection, evaluation, features
from mastwatch.operators.cell_sizes import apply_with_skew_split
from mastwatch.operators.detection import Model
from mastwatch.operators.frames import extend
from mastwatch.operators.history import History
from mastwatch.operators.joins import (
    join_facts,
    join_dimension,
    flag_known_keys,
    union_by_name,
)
from mastwatch.operators.ranking import latest_per_key
from mastwatch.operators.rollups import with_hour
from mastwatch.operators.slices import filter_by_values
from mastwatch.schemas import HOURLY_KEY, MEASUREMENT_KEY
from mastwatch.session import checkpoint_reliably, stage_to_parquet
from mastwatch.settings import ModelSettings
from mastwatch.sources.exports import export_json
from mastwatch.sources.models import ModelUnavailable
from mastwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class NoScoresError(LookupError):
    """Raised when no scores are stored for the requested model versions."""


def train(
    warehouse: Warehouse,
    settings: ModelSettings,
    cutoff: datetime | None = None,
    history: History | None = None,
    keep_scores: bool = False,
) -> tuple[Model, DataFrame]:
    """Fit and save a model on non-incident measurements, optionally only those before ``cutoff``.

    Returns the model and the raw scores of its training rows; set ``keep_scores`` if they will be
    read. Pass a precomputed ``history`` to share it across the models it was built for.
    """
    if history:
        training_df = history.training_set(cutoff)
    else:
        measurements_df, cells_df, incidents_df = warehouse.read_all(
            "cell_metrics", "cells", "incidents"
        )
        if cutoff:
            measurements_df = measurements_df.filter(
                f"event_ts < {times.timestamp_literal(cutoff)}"
            )
        training_df = stage_to_parquet(
            features.training_set(measurements_df, cells_df, incidents_df)
        )
    model, scores_df = detection.fit(training_df, settings, keep_scores)
    warehouse.models.save(model)
    logger.info("trained %s on %d rows", model.version, model.train_rows)
    return model, scores_df


def load_or_train(warehouse: Warehouse, settings: ModelSettings) -> Model:
    """Load the saved model for this version, or train and save one if it cannot be loaded."""
    try:
        return warehouse.models.load(settings.version)
    except ModelUnavailable as error:
        logger.info("training anew: %s", error)
    return train(warehouse, settings)[0]


def score_backlog(
    warehouse: Warehouse,
    models: Sequence[Model],
    as_of: datetime,
    scoring_sets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Score each model's unscored measurements, then store and return the new scores.

    Lag features and the fallback for cells without a baseline both use the full history.
    ``scoring_sets`` maps each version to its ``History.scoring_set``, if trained on a ``History``.
    """
    measurements_df, cells_df, existing_scores_df = warehouse.read_all(
        "cell_metrics", "cells", "anomaly_scores"
    )
    known_readings_df = features.get_known_cell_readings(measurements_df, cells_df)
    get_fallback_baseline = cache(
        lambda: features.compute_known_cells_baseline(measurements_df, cells_df)
    )
    score_dfs = []
    for model in models:
        if detection.filter_by_version(existing_scores_df, model.version).isEmpty():
            unscored_keys_df = None
        else:
            keys_df = known_readings_df.select(*MEASUREMENT_KEY)
            unscored_keys_df = stage_to_parquet(
                detection.filter_unscored(keys_df, existing_scores_df, model.version)
            )
            if unscored_keys_df.isEmpty():
                continue
        has_all_baselines = (
            (unscored_keys_df or cells_df)
            .join(model.baselines, "cell_id", "left_anti")
            .isEmpty()
        )
        fallback_baseline = None if has_all_baselines else get_fallback_baseline()
        if scoring_sets:
            scoring_df = _filter_by_keys(scoring_sets[model.version], unscored_keys_df)
            score_dfs.append(
                detection.score_in_place(scoring_df, model, fallback_baseline)
            )
        else:
            score_dfs.append(
                _score_measurements(
                    measurements_df,
                    cells_df,
                    model,
                    fallback_baseline,
                    unscored_keys_df,
                )
            )
    if not score_dfs:
        return existing_scores_df.limit(0)
    new_scores_df = extend(
        union_by_name(*score_dfs), detected_ts=times.timestamp_literal(as_of)
    )
    return warehouse["anomaly_scores"].append(new_scores_df)


def _score_measurements(
    measurements_df: DataFrame,
    cells_df: DataFrame,
    model: Model,
    fallback_baseline: Mapping[str, float] | None,
    keys_df: DataFrame | None,
) -> DataFrame:
    """Score the measurements matching ``keys_df``, or all measurements if it is None."""

    def score_subset(
        subset_df: DataFrame, cells_df: DataFrame, baselines_df: DataFrame
    ) -> DataFrame:
        sequenced_df = _filter_by_keys(
            features.sequenced_rows(subset_df, cells_df), keys_df
        )
        return detection.score(
            sequenced_df, replace(model, baselines=baselines_df), fallback_baseline
        )

    input_df = (
        measurements_df
        if keys_df is None
        else _get_context_readings(measurements_df, keys_df)
    )
    return apply_with_skew_split(score_subset, input_df, cells_df, model.baselines)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df if keys_df is None else join_facts(df, keys_df, MEASUREMENT_KEY, "left_semi")
    )


def _get_context_readings(measurements_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all readings in the cell-hours of ``keys_df``, plus those cells' latest per other hour."""
    affected_hours_df = stage_to_parquet(
        with_hour(keys_df).select(*HOURLY_KEY).distinct()
    )
    readings_df = with_hour(measurements_df.select(*features.READING_COLUMNS))
    readings_df = join_dimension(
        readings_df,
        affected_hours_df.select("cell_id").distinct(),
        ["cell_id"],
        "left_semi",
    )
    flagged_df = flag_known_keys(
        readings_df, affected_hours_df, HOURLY_KEY, "is_touched"
    )
    latest_unaffected_df = latest_per_key(
        flagged_df.filter("NOT is_touched"), HOURLY_KEY, ["event_ts"]
    )
    return flagged_df.filter("is_touched").unionByName(latest_unaffected_df)


def evaluate(warehouse: Warehouse, versions: Sequence[str] | None = None) -> DataFrame:
    """Evaluate the given model versions (all by default) and write the report as JSON."""
    scores_df = filter_by_values(
        warehouse.read("anomaly_scores"), model_version=versions
    )
    report_df = checkpoint_reliably(
        evaluation.compute_confusion_matrix(scores_df, warehouse.read("incidents"))
    )
    if report_df.isEmpty():
        raise NoScoresError(
            f"no scores of {', '.join(versions or ['any version'])} are stored"
        )
    export_json(report_df, warehouse.root / "reports" / "evaluation")
    return report_df
