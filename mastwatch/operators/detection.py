"""Train the anomaly detector and score measurements with it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from mastwatch.functions import rules
from mastwatch.functions.text import quoted
from mastwatch.operators import features, forest
from mastwatch.operators.frames import extend, aggregate_by
from mastwatch.operators.joins import join_facts
from mastwatch.operators.ranking import number_rows
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.session import stage_to_parquet, run_concurrently
from mastwatch.settings import ModelSettings

SCORING_BATCH_ROWS = 8_000

# Raw scores lie between -1 and 0, so this bounds the size of their histogram.
_SCORE_HISTOGRAM_BINS = 1_000_000


class NotEnoughTrainingRows(ValueError):
    """Raised when there are too few normal measurements to train on."""


@dataclass(frozen=True)
class Model:
    """A trained detector.

    Attributes:
        nodes: The tree nodes, following ``forest.NODE_SCHEMA``.
        offset: The raw score below which a row is anomalous.
        baselines: One row per cell. Kept distributed because it grows with the network.
        fallback: The baseline over all training rows, used for cells not seen in training.
    """

    version: str
    nodes: pa.Table
    offset: float
    baselines: DataFrame
    fallback: Mapping[str, float]
    train_rows: int
    baseline_cells: int


def fit(
    training_set: DataFrame, settings: ModelSettings, persist_scores: bool = False
) -> tuple[Model, DataFrame]:
    """Fit the baselines, forest and offset on a materialized ``features.training_set``.

    Returns the model and the ``raw_score`` of every training row. The scores are recomputed on
    each read unless ``persist_scores`` is set.
    """
    spark = training_set.sparkSession
    fallback, baselines = run_concurrently(
        spark,
        lambda: features.compute_network_baseline(training_set),
        lambda: stage_to_parquet(features.cell_baselines(training_set)),
    )
    row_count = fallback.pop("samples")
    min_rows = max(settings.min_rows, 1)
    if row_count < min_rows:
        raise NotEnoughTrainingRows(
            f"training needs {min_rows} normal rows but found {row_count}"
        )
    features_df = features.build_training_features(training_set, baselines, fallback)
    nodes = forest.grow_forest(features_df, row_count, settings)
    scored = forest.with_raw_score(features_df, nodes).select(
        *MEASUREMENT_KEY, "raw_score"
    )
    if persist_scores:
        scored = stage_to_parquet(scored)
    offset, cell_count = run_concurrently(
        spark,
        lambda: _score_percentile(scored, settings.contamination),
        baselines.count,
    )
    model = Model(
        settings.version, nodes, offset, baselines, fallback, row_count, cell_count
    )
    return model, scored


def _score_percentile(scored: DataFrame, quantile: float) -> float:
    """Compute a percentile from a fine histogram, which unlike a sketch is partition-independent."""
    histogram = aggregate_by(
        scored,
        [f"floor(raw_score * {_SCORE_HISTOGRAM_BINS})"],
        score="min(raw_score)",
        size="count(*)",
    )
    return histogram.selectExpr(f"percentile(score, {quantile}D, size)").first()[0]


def with_model_score(
    measurements: DataFrame,
    model: Model,
    output_col: str,
    fallback: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add the raw score minus the model's offset as ``output_col``.

    ``measurements`` must belong to known cells and include the previous measurement's values.
    Cells without a baseline use ``fallback``, which defaults to the model's own.
    """
    return with_model_scores(measurements, {output_col: model}, fallback)


def with_model_scores(
    measurements: DataFrame,
    models: Mapping[str, Model],
    fallback: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add a :func:`with_model_score` column for each model, named by its key in ``models``.

    All baselines are joined first because Spark loses partitioning information after scoring.
    """
    df = measurements
    for name, model in models.items():
        df = features.with_features(df, model.baselines, fallback or model.fallback)
        df = df.withColumnRenamed("features", f"_features_{name}")
    for name, model in models.items():
        df = forest.with_raw_score(
            extend(df, features=f"_features_{name}"), model.nodes
        )
        df = extend(df, **{name: f"raw_score - {model.offset!r}D"})
    return df.select(*measurements.columns, *models)


def score(
    measurements: DataFrame, model: Model, fallback: Mapping[str, float] | None = None
) -> DataFrame:
    """Add the prediction columns to store. Negative scores and all outages are anomalies."""
    return _flag_anomalies(
        with_model_score(measurements, model, "anomaly_score", fallback), model
    )


def score_in_place(
    scoring_set: DataFrame, model: Model, fallback: Mapping[str, float] | None = None
) -> DataFrame:
    """Like :func:`score`, for a ``History.scoring_set`` that already has this model's baselines."""
    features_df = features.build_training_features(
        scoring_set, model.baselines, fallback or model.fallback
    )
    scored = forest.with_raw_score(features_df, model.nodes)
    return _flag_anomalies(
        extend(scored, anomaly_score=f"raw_score - {model.offset!r}D"), model
    )


def _flag_anomalies(scored: DataFrame, model: Model) -> DataFrame:
    predictions = extend(
        scored, model_version=quoted(model.version), is_anomaly="anomaly_score < 0"
    )
    return apply_outage_override(predictions)


def apply_outage_override(scored: DataFrame) -> DataFrame:
    """Flag every outage and cap its score, regardless of the prediction. Adds ``forced``."""
    return extend(
        extend(scored, forced=rules.OUTAGE_OVERRIDE_CONDITION),
        anomaly_score=f"IF(forced, least(anomaly_score, {rules.OUTAGE_OVERRIDE_SCORE}D), anomaly_score)",
        is_anomaly="is_anomaly OR forced",
    )


def filter_by_version(scores: DataFrame, version: str) -> DataFrame:
    return scores.filter(f"model_version = {quoted(version)}")


def filter_unscored(df: DataFrame, scores: DataFrame, version: str) -> DataFrame:
    """Return the rows not yet scored by the given model version."""
    scored_keys = filter_by_version(scores, version).select(*MEASUREMENT_KEY)
    return join_facts(df, scored_keys, MEASUREMENT_KEY, "left_anti")


def with_batch_number(df: DataFrame, batch_size: int = SCORING_BATCH_ROWS) -> DataFrame:
    """Add a one-based ``batch_no``, assigned in event-time order."""
    numbered = number_rows(df, "batch_no", "event_ts", "cell_id")
    return extend(numbered, batch_no=f"(batch_no - 1) DIV {batch_size} + 1")
