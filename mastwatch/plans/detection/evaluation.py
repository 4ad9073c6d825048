"""Reports that evaluate stored anomaly scores against incident labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs.detection import evaluate
from mastwatch.operators import evaluation
from mastwatch.operators.detection import filter_by_version
from mastwatch.plans.defaults import NEW_VERSION, OLD_VERSION
from mastwatch.sources.warehouse import Source, open_warehouse


def evaluate_detections(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return the confusion matrix and rates for one or all versions, and write a JSON report."""
    return evaluate(
        open_warehouse(spark, source, out_dir), None if version is None else [version]
    )


def label_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Label each score with whether its cell had an active incident at the time."""
    return evaluation.label_scores(*_read_scores_and_incidents(spark, source))


def false_positives_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Report false positives by model version and hour of day."""
    return evaluation.false_positives_by_hour(
        *_read_scores_and_incidents(spark, source)
    )


def score_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision, recall and false positives across a range of score thresholds."""
    return evaluation.threshold_sweep(*_read_scores_and_incidents(spark, source))


def approx_score_cutoff(
    spark: SparkSession, source: Source, share: float = 0.02
) -> DataFrame:
    """Estimate the ``share`` quantile of non-incident scores, to recalibrate each model version."""
    return evaluation.normal_score_cutoff(
        *_read_scores_and_incidents(spark, source), share
    )


def incident_detection_report(
    spark: SparkSession, source: Source, version: str = OLD_VERSION
) -> DataFrame:
    """Report whether a model version detected each incident, and the time to detection."""
    scores, incidents = _read_scores_and_incidents(spark, source)
    return evaluation.detection_by_incident(
        filter_by_version(scores, version), incidents
    )


def compare_model_versions(
    spark: SparkSession,
    source: Source,
    old_version: str = OLD_VERSION,
    new_version: str = NEW_VERSION,
) -> DataFrame:
    """Compare two model versions per cell, before switching from one to the other."""
    scores = open_warehouse(spark, source).read("anomaly_scores")
    return evaluation.compare_versions(scores, old_version, new_version)


def _read_scores_and_incidents(spark: SparkSession, source: Source) -> list[DataFrame]:
    return open_warehouse(spark, source).read_all("anomaly_scores", "incidents")
