"""Anomaly model training, persistence and scoring."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastwatch.functions.text import case_when, quoted
from mastwatch.jobs import detection as jobs
from mastwatch.operators import detection, features, forest
from mastwatch.operators.cell_sizes import apply_with_skew_split
from mastwatch.operators.detection import Model, NotEnoughTrainingRows
from mastwatch.operators.frames import extend
from mastwatch.operators.history import build_history
from mastwatch.operators.joins import join_facts
from mastwatch.plans.defaults import AS_OF, EARLY_TRAINING_END, MODEL
from mastwatch.schemas import MEASUREMENT_KEY
from mastwatch.session import run_concurrently
from mastwatch.settings import ModelSettings
from mastwatch.sources.replay import ReplayPace, run_replays
from mastwatch.sources.warehouse import Source, open_warehouse
from mastwatch.streaming.detection import start_scoring

_PREDICTION_COLUMNS = [
    *MEASUREMENT_KEY,
    "model_version",
    "forced",
    "anomaly_score",
    "is_anomaly",
]


def train_anomaly_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Train the model on all non-incident measurements, save it and return the training scores."""
    model, scored = jobs.train(
        open_warehouse(spark, source, out_dir), settings, keep_scores=True
    )
    return extend(scored, anomaly_score=f"raw_score - {model.offset!r}D")


def score_measurements(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: ModelSettings = MODEL,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store and return a score for every measurement that the model has not scored yet."""
    warehouse = open_warehouse(spark, source, out_dir)
    model = jobs.load_or_train(warehouse, settings)
    return jobs.score_backlog(warehouse, [model], as_of).select(*_PREDICTION_COLUMNS)


def stream_score_measurements(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: ModelSettings = MODEL,
    pace: ReplayPace = ReplayPace(),
) -> DataFrame:
    """Replay measurements in arrival order and return their scores from the saved model."""
    warehouse = open_warehouse(spark, source, out_dir)
    sandbox = warehouse.sandbox(f"replayed_scores_{settings.version}", shared=["cells"])
    _, replay = run_concurrently(
        spark,
        lambda: jobs.load_or_train(warehouse, settings),
        lambda: warehouse.replay("cell_metrics", f"scoring_{settings.version}", pace),
    )
    run_replays(
        start_scoring(
            replay.stream(), sandbox, warehouse.models.load(settings.version)
        ),
        replay,
    )
    return sandbox.read("anomaly_scores").select(*_PREDICTION_COLUMNS)


def apply_outage_override(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored scores with the outage override applied, so every outage is flagged."""
    scores, measurements = open_warehouse(spark, source).read_all(
        "anomaly_scores", "cell_metrics"
    )
    scored_measurements = join_facts(scores, measurements, MEASUREMENT_KEY)
    return detection.apply_outage_override(scored_measurements).select(
        *_PREDICTION_COLUMNS
    )


def save_and_load_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Reload the saved model and summarize its trees, training and saving one first if needed.

    ``changed_scores`` counts the training rows that the reloaded model scores differently from the
    original; it should be 0.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    original = jobs.load_or_train(warehouse, settings)
    loaded = warehouse.models.load(settings.version)

    def score_with_both_models(
        df: DataFrame, cells: DataFrame, incidents: DataFrame, *baselines: DataFrame
    ) -> DataFrame:
        models = {
            "original": replace(original, baselines=baselines[0]),
            "loaded": replace(loaded, baselines=baselines[1]),
        }
        return detection.with_model_scores(
            features.training_rows(df, cells, incidents), models
        )

    history = warehouse.read_all("cell_metrics", "cells", "incidents")
    scored = apply_with_skew_split(
        score_with_both_models, *history, original.baselines, loaded.baselines
    )
    mismatches = scored.filter("original != loaded")
    trees = forest.describe_trees(
        spark.createDataFrame(loaded.nodes, forest.NODE_SCHEMA)
    )
    return trees.selectExpr(
        "tree_id",
        f"{quoted(loaded.version)} AS model_version",
        f"{loaded.train_rows}L AS train_rows",
        f"{loaded.baseline_cells}L AS baseline_cells",
        "* EXCEPT (tree_id)",
        f"{loaded.offset!r}D AS score_offset",
        f"{mismatches.count()}L AS changed_scores",
    )


def retrain_and_compare(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    settings: ModelSettings = MODEL,
    early_end: datetime = EARLY_TRAINING_END,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare a 'full' model trained on all history with an 'early' one cut off at ``early_end``.

    Both are saved and both score all measurements. The 'early' model is skipped if it has too few
    training rows.
    """
    warehouse = open_warehouse(spark, source, out_dir)
    cutoffs = {"full": None, "early": early_end}
    history = build_history(
        *warehouse.read_all("cell_metrics", "cells", "incidents"), [*cutoffs.values()]
    )

    def train(name: str) -> Model:
        variant_settings = replace(settings, version=f"{settings.version}_{name}")
        return jobs.train(warehouse, variant_settings, cutoffs[name], history)[0]

    def train_early() -> Model | None:
        try:
            return train("early")
        except NotEnoughTrainingRows:
            return None

    full_model, early_model = run_concurrently(
        spark, lambda: train("full"), train_early
    )
    models = (
        {"full": full_model, "early": early_model}
        if early_model
        else {"full": full_model}
    )
    scoring_sets = {
        model.version: history.scoring_set(cutoffs[name])
        for name, model in models.items()
    }
    jobs.score_backlog(warehouse, list(models.values()), as_of, scoring_sets)
    report = jobs.evaluate(warehouse, [model.version for model in models.values()])
    metadata_expr = case_when(
        (
            f"model_version = {quoted(model.version)}",
            f"named_struct('model_name', '{name}', 'train_rows', {model.train_rows}L)",
        )
        for name, model in models.items()
    )
    return extend(report, about=metadata_expr).selectExpr(
        "about.*",
        "true_positives + false_negatives AS incident_rows",
        "* EXCEPT (model_version, about)",
    )
